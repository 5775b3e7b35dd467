-- Each appointment with the date and type of its patient's next one.
-- inputs: stg_appointments
SELECT *,
       lead(appointment_date) OVER diary AS next_appointment_date,
       lead(appointment_type) OVER diary AS next_appointment_type
FROM stg_appointments
WINDOW diary AS (
    PARTITION BY patient_id
    ORDER BY appointment_date, appointment_id, clinic_id, clinician_id, appointment_type, status,
             duration_minutes, created_at)
