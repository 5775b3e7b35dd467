WITH claims AS (
    SELECT 'clinician_notes' AS feed, note_id AS record_id, appointment_id,
           unnest(['patient_id', 'clinician_id', 'note_date']) AS column_name,
           unnest(['patient', 'clinician', 'day']) AS subject,
           unnest([patient_id, clinician_id, note_date::DATE::VARCHAR]) AS value
    FROM clinician_notes
    UNION ALL
    SELECT 'billing', billing_id, appointment_id,
           unnest(['patient_id', 'clinic_id', 'service_date']),
           unnest(['patient', 'clinic', 'day']),
           unnest([patient_id, clinic_id, service_date::VARCHAR])
    FROM billing
), versions AS (
    SELECT appointment_id,
           unnest(['patient', 'clinician', 'clinic', 'day']) AS subject,
           unnest([patient_id, clinician_id, clinic_id, appointment_date::VARCHAR]) AS value
    FROM appointments
), known AS (
    SELECT appointment_id, subject, list(DISTINCT value) AS all_values, min(value) AS visit_value
    FROM versions
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT feed, record_id, appointment_id, column_name, value, visit_value
FROM claims JOIN known USING (appointment_id, subject)
WHERE record_id IS NOT NULL AND NOT list_contains(all_values, value)
