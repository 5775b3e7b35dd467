-- Positive charges with tidy text.
SELECT * EXCLUDE (received_at) REPLACE (
    upper(trim(service_code, ' ')) AS service_code,
    trim(service_description, ' ') AS service_description,
    trim(insurance_provider, ' ') AS insurance_provider,
    lower(trim(billing_status, ' ')) AS billing_status, trim(billing_month, ' ') AS billing_month)
FROM billing
WHERE billing_id IS NOT NULL AND NOT isnan(amount) AND amount > 0
