-- The patient dimension as each standard role sees it.
-- inputs: dim_patients
SELECT 'DE_ROLE' AS role, * FROM dim_patients
UNION ALL
SELECT unnest(['ANALYST_ROLE', 'CLINIC_ROLE']), * REPLACE (
    NULL AS date_of_birth, '****MASKED****' AS email_hash, '****MASKED****' AS phone_hash)
FROM dim_patients
