-- The mart rows of clinic ST001.
-- inputs: mart_clinic_monthly_metrics
SELECT * FROM mart_clinic_monthly_metrics WHERE clinic_id = 'ST001'
