-- Patients who reach each step of care in order, by the month of their first consult.
-- inputs: stg_sleep_studies, visits
WITH consults AS (
    SELECT patient_id, min(appointment_date) AS consulted_on
    FROM visits WHERE appointment_type = 'initial_consult' GROUP BY ALL
), studies AS (
    SELECT patient_id, min(study_date) AS studied_on
    FROM consults JOIN stg_sleep_studies USING (patient_id)
    WHERE status = 'completed' AND study_date >= consulted_on GROUP BY ALL
), reviews AS (
    SELECT patient_id, min(appointment_date) AS reviewed_on
    FROM studies JOIN visits USING (patient_id)
    WHERE appointment_type = 'sleep_study_review' AND appointment_date >= studied_on GROUP BY ALL
), therapies AS (
    SELECT patient_id, min(appointment_date) AS treated_on
    FROM reviews JOIN visits USING (patient_id)
    WHERE appointment_type = 'cpap_followup' AND appointment_date >= reviewed_on GROUP BY ALL
)
SELECT date_trunc('month', consulted_on)::DATE AS cohort_month, count(*) AS consulted,
       count(studied_on) AS studied, count(reviewed_on) AS reviewed, count(treated_on) AS treated
FROM consults
LEFT JOIN studies USING (patient_id)
LEFT JOIN reviews USING (patient_id)
LEFT JOIN therapies USING (patient_id)
GROUP BY ALL
