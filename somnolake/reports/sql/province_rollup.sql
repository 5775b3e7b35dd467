-- Yearly figures per clinic, per province and for the chain.
-- inputs: mart_totals
SELECT CASE grain WHEN 'year' THEN 'chain' WHEN 'year+province' THEN 'province' ELSE 'clinic' END
           AS level,
       report_year, province, clinic_id, total_appointments, total_studies,
       appointment_completion_rate, followup_compliance_rate, COLUMNS('_amount$')
FROM mart_totals WHERE report_year IS NOT NULL
