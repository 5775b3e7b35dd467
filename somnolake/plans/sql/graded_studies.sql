-- Sleep studies with the severity band of their apnea index.
-- inputs: stg_sleep_studies
SELECT *,
       CASE WHEN ahi_score < 5 THEN 'normal' WHEN ahi_score < 15 THEN 'mild'
            WHEN ahi_score < 30 THEN 'moderate' WHEN ahi_score >= 30 THEN 'severe'
            ELSE 'unknown' END AS severity_category
FROM stg_sleep_studies
