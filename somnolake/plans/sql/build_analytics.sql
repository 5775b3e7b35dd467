-- The rows and distinct natural ids of each model.
-- inputs: stg_clinician_notes, mart_clinic_monthly_metrics
SELECT model, if(model LIKE 'stg%', 'staging', 'analytics') AS layer,
       if(model LIKE 'stg%', 'view', 'table') AS kind, row_count, distinct_ids
FROM (
    SELECT 'stg_patients', count(*), count(DISTINCT patient_id) FROM stg_patients UNION ALL
    SELECT 'stg_appointments', count(*), count(DISTINCT appointment_id) FROM stg_appointments
    UNION ALL
    SELECT 'stg_sleep_studies', count(*), count(DISTINCT study_id) FROM stg_sleep_studies UNION ALL
    SELECT 'stg_clinician_notes', count(*), count(DISTINCT note_id) FROM stg_clinician_notes
    UNION ALL
    SELECT 'stg_billing', count(*), count(DISTINCT billing_id) FROM stg_billing UNION ALL
    SELECT 'dim_clinics', count(*), count(DISTINCT clinic_id) FROM dim_clinics UNION ALL
    SELECT 'dim_clinicians', count(*), count(DISTINCT clinician_id) FROM dim_clinicians UNION ALL
    SELECT 'dim_patients', count(*), count(DISTINCT patient_id) FROM dim_patients UNION ALL
    SELECT 'fct_appointments', count(*), count(DISTINCT appointment_id) FROM fct_appointments
    UNION ALL
    SELECT 'fct_sleep_studies', count(*), count(DISTINCT study_id) FROM fct_sleep_studies UNION ALL
    SELECT 'mart_clinic_monthly_metrics', count(*), count(DISTINCT clinic_id)
    FROM mart_clinic_monthly_metrics
) AS counted (model, row_count, distinct_ids)
