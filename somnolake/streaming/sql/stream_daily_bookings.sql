-- Appointments per clinic and day.
-- inputs: stg_appointments
SELECT clinic_id, appointment_date, count(*) AS total_appointments,
       count(*) FILTER (status = 'completed') AS completed_appointments,
       count(*) FILTER (status = 'cancelled') AS cancelled_appointments,
       count(*) FILTER (status = 'no_show') AS no_show_appointments,
       sum(duration_minutes)::BIGINT AS booked_minutes
FROM stg_appointments WHERE appointment_date IS NOT NULL
GROUP BY ALL
