-- Each id with everything that it reaches through a shared birth date and contact.
-- inputs: stg_patients
WITH RECURSIVE contacts AS (
    SELECT * FROM (
        SELECT patient_id, date_of_birth, email AS contact FROM stg_patients WHERE '@' IN email
        UNION
        SELECT patient_id, date_of_birth, regexp_replace(phone, '\D', '', 'g') AS number
        FROM stg_patients WHERE trim(number, '0') <> '')
    QUALIFY count(DISTINCT patient_id) OVER (PARTITION BY contact) <= 50
), links AS (
    SELECT DISTINCT a.patient_id AS here, b.patient_id AS there
    FROM contacts AS a JOIN contacts AS b USING (date_of_birth, contact)
), reached (patient_id, here) AS (
    SELECT patient_id, patient_id FROM stg_patients
    UNION
    SELECT patient_id, there FROM reached JOIN links USING (here)
)
SELECT patient_id, min(here) AS person_id, count(*) AS cluster_size FROM reached GROUP BY ALL
