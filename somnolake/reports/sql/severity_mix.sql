-- Completed studies by gender, age decade and severity.
-- inputs: graded_studies, patient_upsert
SELECT *, studies / sum(studies) OVER (PARTITION BY gender, age_decade) AS share
FROM (
    SELECT upper(trim(gender, ' ')) AS gender,
           if(year(study_date) >= year(date_of_birth),
              (year(study_date) - year(date_of_birth)) // 10 * 10, NULL)::INT AS age_decade,
           severity_category, count(*) AS studies
    FROM graded_studies LEFT JOIN patient_upsert USING (patient_id)
    WHERE status = 'completed' GROUP BY ALL)
