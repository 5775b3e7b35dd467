-- Patients seen in each month after that of their first visit.
-- inputs: visits
WITH members AS (
    SELECT patient_id, min(month_date) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_date)) AS cohort_size
    FROM visits GROUP BY patient_id
)
SELECT cohort_month, datediff('month', cohort_month, month_date)::INT AS months_since, cohort_size,
       count(DISTINCT patient_id) AS active_patients,
       (20000 * active_patients + cohort_size) // (2 * cohort_size) / 10000 AS retention_rate
FROM members JOIN visits USING (patient_id)
GROUP BY cohort_month, months_since, cohort_size
