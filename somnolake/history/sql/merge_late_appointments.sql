-- Each appointment's current row, compared with the one that was current in mid-2024.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY appointment_id
        ORDER BY received_at DESC, patient_id DESC, clinic_id DESC, clinician_id DESC,
                 appointment_date DESC, appointment_type DESC, status DESC, duration_minutes DESC,
                 created_at DESC) AS place,
        (patient_id, clinic_id, clinician_id, appointment_date, appointment_type, status,
         duration_minutes, created_at) AS content
    FROM appointments WHERE appointment_id IS NOT NULL
), earlier AS (
    SELECT appointment_id, arg_min(content, place) AS old_content
    FROM ranked WHERE received_at < '2024-07-01' GROUP BY ALL
)
SELECT * EXCLUDE (place, content, old_content),
       CASE WHEN earlier.appointment_id IS NULL THEN 'inserted'
            WHEN content IS DISTINCT FROM old_content THEN 'updated' ELSE 'unchanged' END AS action
FROM ranked LEFT JOIN earlier USING (appointment_id)
WHERE place = 1
