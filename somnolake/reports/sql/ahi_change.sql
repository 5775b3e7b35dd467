-- Each patient's worst score on the first and on the last scored date.
-- inputs: graded_studies
SELECT patient_id, min(study_date) AS first_date,
       first(ahi_score ORDER BY study_date, ahi_score DESC) AS first_ahi,
       first(severity_category ORDER BY study_date, ahi_score DESC) AS first_severity,
       max(study_date) AS last_date, last(ahi_score ORDER BY study_date, ahi_score) AS last_ahi,
       last(severity_category ORDER BY study_date, ahi_score) AS last_severity,
       last_ahi - first_ahi AS ahi_change
FROM graded_studies
WHERE status = 'completed' AND COLUMNS(['patient_id', 'study_date', 'ahi_score']) IS NOT NULL
GROUP BY patient_id HAVING count(DISTINCT study_date) > 1
