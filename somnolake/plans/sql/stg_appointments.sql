-- Appointments with folded codes and a default duration.
SELECT * EXCLUDE (received_at) REPLACE (
    lower(trim(appointment_type, ' ')) AS appointment_type, lower(trim(status, ' ')) AS status,
    ifnull(duration_minutes, 30) AS duration_minutes)
FROM appointments
WHERE appointment_id IS NOT NULL
