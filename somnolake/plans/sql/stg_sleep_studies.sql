-- Sleep studies with folded codes and no NaN scores.
SELECT * EXCLUDE (received_at) REPLACE (
    lower(trim(study_type, ' ')) AS study_type, lower(trim(status, ' ')) AS status,
    if(isnan(ahi_score), NULL, ahi_score) AS ahi_score,
    if(isnan(odi_score), NULL, odi_score) AS odi_score,
    if(isnan(spo2_nadir), NULL, spo2_nadir) AS spo2_nadir)
FROM sleep_studies
WHERE study_id IS NOT NULL
