-- Each appointment with the last version of its patient's chart up to the booking.
SELECT appointment_id, patient_id, clinic_id, created_at, version_at, home_clinic_id,
       clinic_id <> home_clinic_id AS is_away
FROM appointments AS booking
LEFT JOIN LATERAL (
    SELECT updated_at AS version_at, chart.clinic_id AS home_clinic_id
    FROM patients AS chart
    WHERE chart.patient_id = booking.patient_id AND updated_at <= booking.created_at
    ORDER BY updated_at DESC, chart.received_at DESC, chart.clinic_id DESC LIMIT 1) ON true
WHERE appointment_id IS NOT NULL
