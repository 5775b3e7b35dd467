-- Appointments, once per combination of matching dimension rows.
-- inputs: sequenced_appointments, dim_patients, dim_clinics, dim_clinicians
SELECT md5(appointment_id) AS appointment_sk, appointment_id, patient_sk, clinic_sk, clinician_sk,
       appointment_date, date_trunc('month', appointment_date)::DATE AS appointment_month,
       appointment_type, status, duration_minutes, status = 'completed' AS is_completed,
       appointment_type IN ('follow_up', 'cpap_followup') AS is_follow_up, next_appointment_date,
       (next_appointment_date - appointment_date)::INT AS days_to_next_appointment,
       (days_to_next_appointment BETWEEN 0 AND 30) IS TRUE AS has_follow_up_within_30d, created_at
FROM sequenced_appointments
LEFT JOIN (SELECT patient_id, patient_sk FROM dim_patients) USING (patient_id)
LEFT JOIN (SELECT clinic_id, clinic_sk FROM dim_clinics) USING (clinic_id)
LEFT JOIN (SELECT clinician_id, clinician_sk FROM dim_clinicians) USING (clinician_id)
