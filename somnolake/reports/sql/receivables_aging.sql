-- Pending bills after corrections, by their age on the first day of 2025.
-- inputs: billing_merge
SELECT clinic_id, trim(insurance_provider, ' ') AS insurance_provider,
       CASE WHEN age_days > 90 THEN 'over_90' WHEN age_days > 60 THEN '61_90'
            WHEN age_days > 30 THEN '31_60' WHEN age_days <= 30 THEN '0_30' ELSE 'undated'
       END AS age_band,
       count(*) AS bills, sum(amount) AS open_amount
FROM (SELECT *, DATE '2025-01-01' - service_date AS age_days FROM billing_merge)
WHERE amount > 0 AND lower(trim(billing_status, ' ')) = 'pending'
GROUP BY ALL
