-- Rows whose surrogate key or natural id is in no dimension.
-- inputs: checked_values
SELECT model, column_name, record_id, value
FROM checked_values
ANTI JOIN (
    SELECT 'patient_sk' AS column_name, patient_sk AS value FROM dim_patients
    UNION SELECT 'patient_id', patient_id FROM dim_patients
    UNION SELECT 'clinic_sk', clinic_sk FROM dim_clinics
    UNION SELECT 'clinic_id', clinic_id FROM dim_clinics
    UNION SELECT 'clinician_id', clinician_id FROM dim_clinicians) USING (column_name, value)
WHERE ('R' IN checks OR 'O' IN checks) AND value IS NOT NULL
