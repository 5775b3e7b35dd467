-- Each patient's visits, grouped by the number of gaps of over 30 days before them.
-- inputs: visits
SELECT patient_id, min(appointment_date) AS start_date, max(appointment_date) AS end_date,
       count(*) AS visits
FROM (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY patient_id ORDER BY appointment_date)
               AS breaks
    FROM (SELECT *, appointment_date - lag(appointment_date)
                     OVER (PARTITION BY patient_id ORDER BY appointment_date) AS gap
          FROM visits))
GROUP BY patient_id, breaks
