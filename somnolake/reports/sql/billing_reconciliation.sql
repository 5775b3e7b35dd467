-- Raw billing rows by the first reason that keeps them out of the mart.
-- inputs: stg_appointments, stg_sleep_studies
WITH activity AS (
    SELECT clinic_id, date_trunc('month', appointment_date) AS active_month FROM stg_appointments
    UNION SELECT clinic_id, date_trunc('month', study_date) FROM stg_sleep_studies
), judged AS (
    SELECT *,
           CASE WHEN billing_id IS NULL THEN 'no_id'
                WHEN amount IS NULL OR isnan(amount) OR amount <= 0 THEN 'not_positive'
                WHEN NOT EXISTS (FROM clinics WHERE clinic_id = bill.clinic_id)
                    THEN 'unknown_clinic'
                WHEN service_date IS NULL THEN 'undated'
                WHEN NOT EXISTS (FROM activity WHERE clinic_id = bill.clinic_id
                                 AND active_month = date_trunc('month', service_date))
                    THEN 'idle_month'
                ELSE 'in_mart' END AS fate
    FROM billing AS bill
)
SELECT clinic_id, date_trunc('month', service_date)::DATE AS month_date, fate, count(*) AS bills,
       round(ifnull(sum(amount) FILTER (NOT isnan(amount)), 0), 4) AS total_amount
FROM judged GROUP BY ALL
