-- Headline figures per clinic and for the chain.
-- inputs: mart_totals
SELECT clinic_id, total_appointments, total_studies, COLUMNS('_rate$')
FROM mart_totals WHERE grain IN ('clinic', '')
