-- Sleep studies, once per combination of matching dimension rows.
-- inputs: graded_studies, dim_patients, dim_clinics, dim_clinicians
SELECT md5(study_id) AS study_sk, study_id, patient_sk, clinic_sk, clinician_sk, study_date,
       date_trunc('month', study_date)::DATE AS study_month, study_type, status,
       status = 'completed' AS is_completed, ahi_score, odi_score, spo2_nadir, severity_category,
       report_generated_at, (report_generated_at::DATE - study_date)::INT AS days_to_report,
       created_at
FROM graded_studies
LEFT JOIN (SELECT patient_id, patient_sk FROM dim_patients) USING (patient_id)
LEFT JOIN (SELECT clinic_id, clinic_sk FROM dim_clinics) USING (clinic_id)
LEFT JOIN (SELECT clinician_id, clinician_sk FROM dim_clinicians) USING (clinician_id)
