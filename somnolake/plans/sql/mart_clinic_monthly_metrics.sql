-- Each active clinic-month, with its measures looked up one row at a time.
-- inputs: fct_appointments, fct_sleep_studies, stg_billing, dim_clinics
SELECT clinic.* EXCLUDE (is_active), month_date, strftime(month_date, '%Y-%m') AS month_year,
       booked AS total_appointments, seen AS completed_appointments,
       cancelled AS cancelled_appointments, missed AS no_show_appointments,
       (20000 * seen + booked) // nullif(2 * booked, 0) / 10000 AS appointment_completion_rate,
       recorded AS total_studies, scored AS completed_studies,
       (20000 * scored + recorded) // nullif(2 * recorded, 0) / 10000 AS study_completion_rate,
       followed AS patients_with_followup_30d, seen AS patients_needing_followup,
       (20000 * followed + seen) // nullif(2 * seen, 0) / 10000 AS followup_compliance_rate,
       ifnull(billed, 0) AS total_billed_amount, ifnull(collected, 0) AS total_collected_amount
FROM dim_clinics AS clinic,
LATERAL (
    SELECT appointment_month AS month_date FROM fct_appointments WHERE clinic_sk = clinic.clinic_sk
    UNION
    SELECT study_month FROM fct_sleep_studies WHERE clinic_sk = clinic.clinic_sk),
LATERAL (
    SELECT count(*) AS booked, count(*) FILTER (is_completed) AS seen,
           count(*) FILTER (status = 'cancelled') AS cancelled,
           count(*) FILTER (status = 'no_show') AS missed,
           count(*) FILTER (is_completed AND has_follow_up_within_30d) AS followed
    FROM fct_appointments WHERE clinic_sk = clinic.clinic_sk AND appointment_month = month_date),
LATERAL (
    SELECT count(*) AS recorded, count(*) FILTER (is_completed) AS scored
    FROM fct_sleep_studies WHERE clinic_sk = clinic.clinic_sk AND study_month = month_date),
LATERAL (
    SELECT sum(amount) AS billed,
           sum(amount) FILTER (billing_status IN ('paid', 'approved')) AS collected
    FROM stg_billing JOIN dim_clinics AS listing USING (clinic_id)
    WHERE listing.clinic_sk = clinic.clinic_sk AND date_trunc('month', service_date) = month_date)
