-- Every pair of ids with one birth date and names at most two edits apart. DuckDB counts edits
-- in bytes, so each pair's characters are first mapped to single bytes.
-- inputs: stg_patients
WITH named AS (
    SELECT DISTINCT patient_id, date_of_birth,
           string_split(lower(first_name) || ' ' || lower(last_name), '') AS letters
    FROM stg_patients WHERE first_name IS NOT NULL AND last_name IS NOT NULL
), pairs AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, a.letters AS letters_a,
           b.letters AS letters_b, list_distinct(a.letters || b.letters) AS alphabet
    FROM named AS a JOIN named AS b
        ON a.date_of_birth = b.date_of_birth AND a.patient_id < b.patient_id
)
SELECT patient_id_a, patient_id_b, min(levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
))::INT AS distance
FROM pairs
GROUP BY ALL HAVING distance <= 2
