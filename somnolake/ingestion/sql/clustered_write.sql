-- Rows per pair of clustering values.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'appointments' AS table_name, appointment_date::VARCHAR AS period, clinic_id
    FROM appointments
    UNION ALL SELECT 'sleep_studies', study_date::VARCHAR, clinic_id FROM sleep_studies
    UNION ALL SELECT 'billing', billing_month, clinic_id FROM billing)
GROUP BY ALL
