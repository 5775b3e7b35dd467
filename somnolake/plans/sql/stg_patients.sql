-- Patients with tidy text, active unless stated otherwise.
SELECT * EXCLUDE (received_at) REPLACE (
    trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
    upper(trim(gender, ' ')) AS gender, lower(trim(email, ' ')) AS email,
    trim(phone, ' ') AS phone, is_active IS NOT FALSE AS is_active)
FROM patients
WHERE patient_id IS NOT NULL
