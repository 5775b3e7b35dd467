-- The distinct severe results, each with its clinic's name.
-- inputs: stg_sleep_studies
SELECT DISTINCT study_id, patient_id, clinic_id, study_date, ahi_score,
       (SELECT min(clinic_name) FROM clinics WHERE clinic_id = study.clinic_id) AS clinic_name
FROM stg_sleep_studies AS study WHERE ahi_score >= 30
