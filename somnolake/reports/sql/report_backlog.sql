-- For each clinic and day of 2023 and 2024, the studies begun and not yet reported.
-- inputs: stg_sleep_studies
SELECT *, (SELECT count(*) FROM stg_sleep_studies
           WHERE clinic_id = days.clinic_id AND status IN ('completed', 'pending')
             AND study_date <= backlog_date
             AND (report_generated_at::DATE > backlog_date) IS NOT FALSE) AS open_studies
FROM (
    SELECT DISTINCT clinic_id,
           unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
               AS backlog_date
    FROM clinics WHERE clinic_id IS NOT NULL) AS days
