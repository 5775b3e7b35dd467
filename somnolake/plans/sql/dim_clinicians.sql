-- Clinicians, once per listing of their home clinic.
-- inputs: dim_clinics
SELECT md5(clinician_id) AS clinician_sk, clinician_id,
       trim(person.first_name, ' ') AS first_name, trim(person.last_name, ' ') AS last_name,
       trim(person.first_name, ' ') || ' ' || trim(person.last_name, ' ') AS full_name,
       specialty, clinic_id, clinic_sk, true AS is_active
FROM clinicians AS person LEFT JOIN dim_clinics USING (clinic_id)
WHERE clinician_id IS NOT NULL
