-- The failures of each check, counted from the lists of violations.
-- inputs: check_not_null, check_unique, check_accepted_values, check_relationships
-- inputs: check_no_future_appointments
WITH listed (model, not_null, "unique", accepted_values, relationships) AS (VALUES
    ('stg_patients', 'patient_id clinic_id date_of_birth', 'patient_id', 'gender', NULL),
    ('stg_appointments', 'appointment_id patient_id clinic_id appointment_date', 'appointment_id',
     'status', NULL),
    ('stg_sleep_studies', 'study_id patient_id', 'study_id', 'study_type status', NULL),
    ('stg_clinician_notes', 'note_id patient_id clinician_id', 'note_id', NULL, NULL),
    ('stg_billing', 'billing_id patient_id amount', 'billing_id', 'billing_status', NULL),
    ('dim_patients', 'patient_sk patient_id clinic_sk date_of_birth', 'patient_sk patient_id',
     'gender', 'clinic_sk'),
    ('dim_clinics', 'clinic_sk clinic_id clinic_name', 'clinic_sk clinic_id', NULL, NULL),
    ('dim_clinicians', 'clinician_sk clinician_id clinic_sk', 'clinician_sk clinician_id', NULL,
     'clinic_sk'),
    ('fct_appointments', 'appointment_sk appointment_id patient_sk clinic_sk clinician_sk '
     || 'appointment_date status is_completed has_follow_up_within_30d',
     'appointment_sk appointment_id', 'status', 'patient_sk clinic_sk'),
    ('fct_sleep_studies', 'study_sk study_id patient_sk clinic_sk severity_category',
     'study_sk study_id', 'severity_category', 'patient_sk clinic_sk'),
    ('mart_clinic_monthly_metrics', 'clinic_sk clinic_id month_date', NULL, NULL, NULL)
), declared AS (
    SELECT model, unnest(split(names, ' ')) AS column_name, check_name
    FROM listed UNPIVOT (
        names FOR check_name IN (not_null, "unique", accepted_values, relationships))
), found AS (
    SELECT model, column_name, 'not_null' AS check_name FROM check_not_null
    UNION ALL SELECT model, column_name, 'unique' FROM check_unique
    UNION ALL SELECT model, column_name, 'accepted_values' FROM check_accepted_values
    UNION ALL SELECT model, column_name, 'relationships' FROM check_relationships
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT model, column_name, check_name, count(found.model) AS failures
    FROM declared LEFT JOIN found USING (model, column_name, check_name) GROUP BY ALL
    UNION ALL
    SELECT 'fct_appointments', NULL, 'no_future_appointments', count(*)
    FROM check_no_future_appointments
    UNION ALL
    SELECT 'mart_clinic_monthly_metrics', NULL, 'rates_valid', count(*)
    FROM mart_clinic_monthly_metrics
    WHERE least(*COLUMNS('_rate$')) < 0 OR greatest(*COLUMNS('_rate$')) > 1)
