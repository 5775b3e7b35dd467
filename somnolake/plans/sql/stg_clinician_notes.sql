-- Notes that have an id and name a patient.
SELECT * EXCLUDE (received_at) REPLACE (
    lower(trim(note_type, ' ')) AS note_type, trim(content, ' ') AS content)
FROM clinician_notes
WHERE note_id IS NOT NULL AND patient_id IS NOT NULL
