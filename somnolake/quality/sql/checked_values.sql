-- Every checked cell of every model. Its checks are N (not null), U (unique), A (accepted
-- values), R (relationship), and O for the orphan checks that are not part of the suite.
-- inputs: stg_clinician_notes, mart_clinic_monthly_metrics
SELECT model, record_id, cell[1] AS column_name, cell[2] AS checks, cell[3] AS value
FROM (
    SELECT 'stg_patients', patient_id, unnest([
        ('patient_id', 'NUO', patient_id), ('clinic_id', 'NO', clinic_id),
        ('date_of_birth', 'N', date_of_birth::VARCHAR), ('gender', 'A', gender)]) FROM stg_patients
    UNION ALL SELECT 'stg_appointments', appointment_id, unnest([
        ('appointment_id', 'NU', appointment_id), ('patient_id', 'NO', patient_id),
        ('clinic_id', 'NO', clinic_id), ('clinician_id', 'O', clinician_id),
        ('appointment_date', 'N', appointment_date::VARCHAR), ('status', 'A', status)])
    FROM stg_appointments
    UNION ALL SELECT 'stg_sleep_studies', study_id, unnest([
        ('study_id', 'NU', study_id), ('patient_id', 'NO', patient_id),
        ('clinic_id', 'O', clinic_id), ('clinician_id', 'O', clinician_id),
        ('study_type', 'A', study_type), ('status', 'A', status)]) FROM stg_sleep_studies
    UNION ALL SELECT 'stg_clinician_notes', note_id, unnest([
        ('note_id', 'NU', note_id), ('patient_id', 'NO', patient_id),
        ('clinician_id', 'NO', clinician_id)]) FROM stg_clinician_notes
    UNION ALL SELECT 'stg_billing', billing_id, unnest([
        ('billing_id', 'NU', billing_id), ('patient_id', 'NO', patient_id),
        ('clinic_id', 'O', clinic_id), ('amount', 'N', amount::VARCHAR),
        ('billing_status', 'A', billing_status)]) FROM stg_billing
    UNION ALL SELECT 'dim_patients', patient_id, unnest([
        ('patient_sk', 'NU', patient_sk), ('patient_id', 'NU', patient_id),
        ('clinic_sk', 'NR', clinic_sk), ('date_of_birth', 'N', date_of_birth::VARCHAR),
        ('gender', 'A', gender)]) FROM dim_patients
    UNION ALL SELECT 'dim_clinics', clinic_id, unnest([
        ('clinic_sk', 'NU', clinic_sk), ('clinic_id', 'NU', clinic_id),
        ('clinic_name', 'N', clinic_name)]) FROM dim_clinics
    UNION ALL SELECT 'dim_clinicians', clinician_id, unnest([
        ('clinician_sk', 'NU', clinician_sk), ('clinician_id', 'NU', clinician_id),
        ('clinic_sk', 'NR', clinic_sk)]) FROM dim_clinicians
    UNION ALL SELECT 'fct_appointments', appointment_id, unnest([
        ('appointment_sk', 'NU', appointment_sk), ('appointment_id', 'NU', appointment_id),
        ('patient_sk', 'NR', patient_sk), ('clinic_sk', 'NR', clinic_sk),
        ('clinician_sk', 'N', clinician_sk), ('appointment_date', 'N', appointment_date::VARCHAR),
        ('status', 'NA', status), ('is_completed', 'N', is_completed::VARCHAR),
        ('has_follow_up_within_30d', 'N', has_follow_up_within_30d::VARCHAR)])
    FROM fct_appointments
    UNION ALL SELECT 'fct_sleep_studies', study_id, unnest([
        ('study_sk', 'NU', study_sk), ('study_id', 'NU', study_id),
        ('patient_sk', 'NR', patient_sk), ('clinic_sk', 'NR', clinic_sk),
        ('severity_category', 'NA', severity_category)]) FROM fct_sleep_studies
    UNION ALL SELECT 'mart_clinic_monthly_metrics', clinic_id, unnest([
        ('clinic_sk', 'N', clinic_sk), ('clinic_id', 'N', clinic_id),
        ('month_date', 'N', month_date::VARCHAR)]) FROM mart_clinic_monthly_metrics
) AS cells (model, record_id, cell)
