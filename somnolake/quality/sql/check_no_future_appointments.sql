-- Appointment facts dated after the first day of 2025.
-- inputs: fct_appointments
SELECT appointment_id, appointment_date, DATE '2025-01-01' AS today
FROM fct_appointments WHERE appointment_date > today
