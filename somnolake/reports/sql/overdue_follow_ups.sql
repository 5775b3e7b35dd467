-- Active patients who, on the first day of 2025, are overdue and have nothing scheduled.
-- inputs: patient_upsert, visits
SELECT patient_id, clinic_id, last_visit_date,
       (DATE '2025-01-01' - last_visit_date - 30)::INT AS days_overdue
FROM patient_upsert
JOIN (SELECT patient_id, max(appointment_date) AS last_visit_date
      FROM visits WHERE appointment_date <= '2025-01-01' GROUP BY ALL) USING (patient_id)
ANTI JOIN (FROM stg_appointments WHERE status = 'scheduled' AND appointment_date >= '2025-01-01')
    USING (patient_id)
WHERE is_active IS NOT FALSE AND days_overdue > 0
