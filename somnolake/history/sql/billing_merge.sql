-- Each bill's current row after corrections, and where it came from.
SELECT * EXCLUDE (is_correction),
       CASE WHEN bool_and(is_correction) OVER (PARTITION BY billing_id) THEN 'inserted'
            WHEN is_correction THEN 'updated' ELSE 'kept' END AS action
FROM (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount)
    FROM (SELECT *, false AS is_correction FROM billing
          UNION ALL SELECT *, true FROM billing_corrections))
WHERE billing_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY billing_id
    ORDER BY received_at DESC, is_correction DESC, patient_id DESC, clinic_id DESC,
             appointment_id DESC, service_date DESC, service_code DESC, service_description DESC,
             amount DESC, insurance_provider DESC, billing_status DESC, billing_month DESC,
             created_at DESC) = 1
