-- Each patient's current row.
SELECT * FROM patients
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY updated_at DESC, received_at DESC, first_name DESC, last_name DESC, date_of_birth DESC,
             gender DESC, email DESC, phone DESC, clinic_id DESC, is_active DESC, created_at DESC
) = 1
