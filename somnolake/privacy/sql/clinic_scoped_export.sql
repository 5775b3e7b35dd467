-- The rows of each model that belong to each clinic.
-- inputs: mart_clinic_monthly_metrics
SELECT clinic_id, part[1] AS model, part[2] AS row_count,
       if(model = 'dim_patients', row_count, 0) AS masked_rows
FROM (
    SELECT clinic_id, unnest([
        ('dim_patients', (SELECT count(*) FROM dim_patients WHERE clinic_sk = own_key)),
        ('fct_appointments', (SELECT count(*) FROM fct_appointments WHERE clinic_sk = own_key)),
        ('fct_sleep_studies', (SELECT count(*) FROM fct_sleep_studies WHERE clinic_sk = own_key)),
        ('mart_clinic_monthly_metrics',
         (SELECT count(*) FROM mart_clinic_monthly_metrics WHERE clinic_sk = own_key))]) AS part
    FROM (SELECT DISTINCT clinic_id, clinic_sk AS own_key FROM dim_clinics))
