-- Values that are required and missing, or longer than their column allows.
WITH cells (table_name, record_id, cell) AS (
    SELECT 'clinics', clinic_id, unnest([
        ('clinic_id', clinic_id, 10, true), ('clinic_name', clinic_name, 100, true),
        ('city', city, 50, false), ('province', province, 50, false)]) FROM clinics
    UNION ALL SELECT 'clinicians', clinician_id, unnest([
        ('clinician_id', clinician_id, 36, true), ('first_name', first_name, 50, false),
        ('last_name', last_name, 50, false), ('specialty', specialty, 100, false),
        ('clinic_id', clinic_id, 10, false)]) FROM clinicians
    UNION ALL SELECT 'patients', patient_id, unnest([
        ('patient_id', patient_id, 36, true), ('first_name', first_name, 50, false),
        ('last_name', last_name, 50, false), ('gender', gender, 10, false),
        ('email', email, 150, false), ('phone', phone, 30, false),
        ('clinic_id', clinic_id, 10, false)]) FROM patients
    UNION ALL SELECT 'appointments', appointment_id, unnest([
        ('appointment_id', appointment_id, 36, true), ('patient_id', patient_id, 36, false),
        ('clinic_id', clinic_id, 10, false), ('clinician_id', clinician_id, 36, false),
        ('appointment_type', appointment_type, 50, false), ('status', status, 20, false)])
    FROM appointments
    UNION ALL SELECT 'sleep_studies', study_id, unnest([
        ('study_id', study_id, 36, true), ('patient_id', patient_id, 36, false),
        ('clinic_id', clinic_id, 10, false), ('clinician_id', clinician_id, 36, false),
        ('study_type', study_type, 30, false), ('status', status, 20, false)]) FROM sleep_studies
    UNION ALL SELECT 'clinician_notes', note_id, unnest([
        ('note_id', note_id, 36, true), ('patient_id', patient_id, 36, false),
        ('clinician_id', clinician_id, 36, false), ('appointment_id', appointment_id, 36, false),
        ('note_type', note_type, 50, false), ('content', content, 4000, false)])
    FROM clinician_notes
    UNION ALL SELECT 'billing', billing_id, unnest([
        ('billing_id', billing_id, 36, true), ('patient_id', patient_id, 36, false),
        ('clinic_id', clinic_id, 10, false), ('appointment_id', appointment_id, 36, false),
        ('service_code', service_code, 10, false),
        ('service_description', service_description, 100, false),
        ('insurance_provider', insurance_provider, 100, false),
        ('billing_status', billing_status, 20, false), ('billing_month', billing_month, 7, false)])
    FROM billing
)
SELECT table_name, record_id, cell[1] AS column_name,
       if(cell[2] IS NULL, 'required', 'too_long') AS rule, length(cell[2])::INT AS value_length
FROM cells
WHERE length(cell[2]) > cell[3] OR (cell[4] AND cell[2] IS NULL)
