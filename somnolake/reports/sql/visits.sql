-- Completed appointments that have a patient and a date.
-- inputs: stg_appointments
SELECT *, date_trunc('month', appointment_date)::DATE AS month_date
FROM stg_appointments
WHERE status = 'completed' AND patient_id IS NOT NULL AND appointment_date IS NOT NULL
