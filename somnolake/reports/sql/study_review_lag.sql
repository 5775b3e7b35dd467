-- Each reported study with its patient's first review from the report's day on.
-- inputs: stg_sleep_studies, visits
SELECT *, (review_date - report_date)::INT AS days_to_review
FROM (
    SELECT study_id, patient_id, clinic_id, report_generated_at::DATE AS report_date,
           (SELECT min(appointment_date) FROM visits
            WHERE patient_id = study.patient_id AND appointment_type = 'sleep_study_review'
              AND appointment_date >= report_generated_at::DATE) AS review_date
    FROM stg_sleep_studies AS study
    WHERE status = 'completed' AND report_generated_at IS NOT NULL)
