-- The same service and amount charged to a visit under several billing ids.
-- inputs: stg_billing
SELECT appointment_id, service_code, amount, count(DISTINCT billing_id) AS charges,
       first(billing_id ORDER BY created_at, billing_id) AS first_billing_id,
       amount * (charges - 1) AS excess_amount
FROM stg_billing
WHERE appointment_id IS NOT NULL AND service_code IS NOT NULL
GROUP BY appointment_id, service_code, amount HAVING charges > 1
