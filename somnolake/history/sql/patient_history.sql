-- One row per period in which a patient's cleaned chart stood still.
WITH saves AS (
    SELECT patient_id, updated_at, {
        first_name: trim(first_name, ' '), last_name: trim(last_name, ' '),
        date_of_birth: date_of_birth, gender: upper(trim(gender, ' ')),
        email: lower(trim(email, ' ')), phone: trim(phone, ' '), clinic_id: clinic_id,
        is_active: is_active IS NOT FALSE} AS chart
    FROM patients
    WHERE patient_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, updated_at
        ORDER BY received_at DESC, first_name DESC, last_name DESC, date_of_birth DESC, gender DESC,
                 email DESC, phone DESC, clinic_id DESC, is_active DESC) = 1
), changes AS (
    SELECT * FROM saves
    QUALIFY chart IS DISTINCT FROM lag(chart) OVER (PARTITION BY patient_id ORDER BY updated_at)
)
SELECT patient_id, (row_number() OVER versions)::INT AS version, chart.*, updated_at AS valid_from,
       lead(updated_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY patient_id ORDER BY updated_at)
