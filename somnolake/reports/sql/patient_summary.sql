-- Each registered patient's totals from the other four feeds.
-- inputs: stg_patients, stg_appointments, stg_sleep_studies, stg_clinician_notes, stg_billing
SELECT *
FROM (SELECT DISTINCT patient_id FROM stg_patients) AS person,
LATERAL (
    SELECT count(*) AS total_appointments,
           count(*) FILTER (status = 'completed') AS completed_appointments,
           count(*) FILTER (status = 'no_show') AS no_show_appointments,
           max(appointment_date) FILTER (status = 'completed') AS last_visit_date
    FROM stg_appointments WHERE patient_id = person.patient_id),
LATERAL (
    SELECT count(*) AS total_studies, max(ahi_score) AS max_ahi
    FROM stg_sleep_studies WHERE patient_id = person.patient_id),
LATERAL (
    SELECT count(*) AS total_notes FROM stg_clinician_notes WHERE patient_id = person.patient_id),
LATERAL (
    SELECT ifnull(sum(amount), 0) AS total_billed_amount,
           ifnull(sum(amount) FILTER (billing_status IN ('paid', 'approved')), 0)
               AS total_collected_amount
    FROM stg_billing WHERE patient_id = person.patient_id)
