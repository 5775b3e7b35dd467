-- Appointment ids with a completed visit or a bill, but not both.
-- inputs: stg_appointments, stg_billing
WITH completed AS (FROM stg_appointments WHERE status = 'completed')
SELECT appointment_id, 'unbilled' AS finding, min(appointment_date) AS first_date,
       0::DOUBLE AS billed_amount
FROM completed ANTI JOIN stg_billing USING (appointment_id)
GROUP BY appointment_id
UNION ALL
SELECT appointment_id,
       if(appointment_id IN (SELECT appointment_id FROM stg_appointments),
          'not_completed', 'unknown_appointment'),
       min(service_date), sum(amount)
FROM stg_billing ANTI JOIN completed USING (appointment_id)
WHERE appointment_id IS NOT NULL
GROUP BY appointment_id
