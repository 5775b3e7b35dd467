-- Days from study to report per clinic and month, from the sorted list of them.
-- inputs: stg_sleep_studies
SELECT * EXCLUDE (waits), list_avg(waits) AS mean_days,
       waits[(reported + 1) // 2] AS median_days, waits[(9 * reported + 9) // 10] AS p90_days
FROM (
    SELECT clinic_id, date_trunc('month', study_date)::DATE AS month_date,
           count(*) FILTER (wait >= 0) AS reported, count(*) FILTER (wait IS NULL) AS unreported,
           count(*) FILTER (wait < 0) AS misdated,
           list(wait ORDER BY wait) FILTER (wait >= 0) AS waits
    FROM (SELECT *, (report_generated_at::DATE - study_date)::INT AS wait FROM stg_sleep_studies)
    WHERE status = 'completed' AND study_date IS NOT NULL GROUP BY ALL)
