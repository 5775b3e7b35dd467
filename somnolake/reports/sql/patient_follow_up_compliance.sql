-- Patients seen per clinic and month, and those with a follow-up visit 1 to 30 days later.
-- inputs: visits
SELECT clinic_id, month_date, count(DISTINCT patient_id) AS patients_seen,
       count(DISTINCT patient_id) FILTER (followed) AS patients_followed_up,
       (20000 * patients_followed_up + patients_seen) // (2 * patients_seen) / 10000
           AS compliance_rate
FROM (
    SELECT *, EXISTS (
        FROM visits AS later
        WHERE later.patient_id = visits.patient_id
          AND later.appointment_type IN ('follow_up', 'cpap_followup')
          AND later.appointment_date - visits.appointment_date BETWEEN 1 AND 30) AS followed
    FROM visits)
GROUP BY clinic_id, month_date
