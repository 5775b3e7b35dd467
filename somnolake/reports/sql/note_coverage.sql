-- Each clinician's visits, those with a note, and the mean days until the first note.
-- inputs: stg_appointments, stg_clinician_notes
SELECT clinician_id, count(*) AS visits, count(*) FILTER (notes > 0) AS noted_visits,
       (20000 * noted_visits + visits) // (2 * visits) / 10000 AS coverage_rate,
       avg(signed_on - appointment_date) AS mean_days_to_note
FROM (
    SELECT appointment_id, visit.clinician_id, appointment_date, count(note_id) AS notes,
           min(note.created_at)::DATE AS signed_on
    FROM stg_appointments AS visit LEFT JOIN stg_clinician_notes AS note USING (appointment_id)
    WHERE status = 'completed' AND visit.clinician_id IS NOT NULL AND appointment_date IS NOT NULL
    GROUP BY ALL)
GROUP BY clinician_id
