-- The date and type of each patient's next appointment.
-- inputs: sequenced_appointments
SELECT appointment_id, patient_id, appointment_date, appointment_type, COLUMNS('^next_')
FROM sequenced_appointments
