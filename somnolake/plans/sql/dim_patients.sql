-- Patients as of 2025, once per listing of their home clinic, with hashed contacts.
-- inputs: stg_patients, dim_clinics
SELECT md5(patient_id) AS patient_sk, patient_id, first_name, last_name,
       first_name || ' ' || last_name AS full_name, date_of_birth,
       (2025 - year(date_of_birth))::INT AS age, gender, sha256(email) AS email_hash,
       sha256(regexp_replace(phone, '\D', '', 'g')) AS phone_hash,
       clinic_id, clinic_sk, stg_patients.is_active, created_at, updated_at
FROM stg_patients LEFT JOIN dim_clinics USING (clinic_id)
