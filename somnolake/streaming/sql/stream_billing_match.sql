-- Pairs of a completed appointment and a bill for it made 0 to 30 days later.
-- inputs: stg_appointments, stg_billing
SELECT appointment_id, billing_id, visit.clinic_id, appointment_date, amount,
       (bill.created_at::DATE - appointment_date)::INT AS days_to_bill
FROM stg_appointments AS visit JOIN stg_billing AS bill USING (appointment_id)
WHERE status = 'completed' AND days_to_bill BETWEEN 0 AND 30
