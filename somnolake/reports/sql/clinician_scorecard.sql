-- Each clinician's month at each clinic, ranked by minutes of completed visits.
-- inputs: stg_appointments, stg_sleep_studies
WITH diary AS (
    SELECT clinic_id, date_trunc('month', appointment_date)::DATE AS month_date, clinician_id,
           count(*) AS booked, count(*) FILTER (status = 'completed') AS seen,
           sum(duration_minutes) FILTER (status = 'completed') AS worked
    FROM stg_appointments GROUP BY ALL
), lab AS (
    SELECT clinic_id, date_trunc('month', study_date)::DATE AS month_date, clinician_id,
           count(*) FILTER (status = 'completed') AS scored
    FROM stg_sleep_studies GROUP BY ALL
)
SELECT clinic_id, month_date, clinician_id, ifnull(booked, 0) AS total_appointments,
       ifnull(seen, 0) AS completed_appointments, ifnull(scored, 0) AS completed_studies,
       ifnull(worked, 0)::BIGINT AS visit_minutes,
       (20000 * seen + booked) // (2 * booked) / 10000 AS appointment_completion_rate,
       (rank() OVER (PARTITION BY clinic_id, month_date ORDER BY visit_minutes DESC))::INT
           AS workload_rank
FROM diary FULL JOIN lab USING (clinic_id, month_date, clinician_id)
WHERE clinic_id IS NOT NULL AND month_date IS NOT NULL AND clinician_id IS NOT NULL
