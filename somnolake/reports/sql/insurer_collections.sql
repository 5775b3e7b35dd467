-- Amounts and the share of settled bills denied, per insurer and service.
-- inputs: stg_billing
SELECT insurance_provider, service_code, count(*) AS bills, sum(amount) AS billed_amount,
       sum(if(collected, amount, 0)) AS collected_amount,
       sum(if(denied, amount, 0)) AS denied_amount,
       (20000 * count(*) FILTER (denied) + count(*) FILTER (collected OR denied))
           // nullif(2 * count(*) FILTER (collected OR denied), 0) / 10000 AS denial_rate
FROM (SELECT *, billing_status IN ('paid', 'approved') AS collected,
             billing_status = 'denied' AS denied
      FROM stg_billing)
GROUP BY ALL
