-- The faults of each extract of appointments.
SELECT received_at, count(*) AS rows_received,
       count(*) FILTER (appointment_id IS NULL OR patient_id IS NULL OR clinic_id IS NULL
                        OR appointment_date IS NULL) AS missing_values,
       count(*) FILTER (lower(trim(status, ' '))
                        NOT IN ('scheduled', 'completed', 'cancelled', 'no_show')) AS bad_status,
       count(patient_id) - count(known_patient) AS unknown_patient,
       count(clinic_id) - count(known_clinic) AS unknown_clinic
FROM appointments
LEFT JOIN (SELECT DISTINCT patient_id AS known_patient FROM patients) ON patient_id = known_patient
LEFT JOIN (SELECT DISTINCT clinic_id AS known_clinic FROM clinics) ON clinic_id = known_clinic
GROUP BY received_at
