-- The mart's measures summed at every level that the dashboard shows, with rates from the sums.
-- inputs: mart_clinic_monthly_metrics
SELECT *,
       (20000 * seen + total_appointments) // nullif(2 * total_appointments, 0) / 10000
           AS appointment_completion_rate,
       (20000 * scored + total_studies) // nullif(2 * total_studies, 0) / 10000
           AS study_completion_rate,
       (20000 * followed + due) // nullif(2 * due, 0) / 10000 AS followup_compliance_rate
FROM (
    SELECT concat_ws('+', if(grouping(report_year) = 0, 'year', NULL),
                     if(grouping(month_date) = 0, 'month', NULL),
                     if(grouping(province) = 0, 'province', NULL),
                     if(grouping(clinic_id) = 0, 'clinic', NULL)) AS grain,
           report_year, month_date, province, clinic_id,
           ifnull(sum(total_appointments), 0)::BIGINT AS total_appointments,
           ifnull(sum(total_studies), 0)::BIGINT AS total_studies,
           sum(completed_appointments) AS seen, sum(completed_studies) AS scored,
           sum(patients_with_followup_30d) AS followed, sum(patients_needing_followup) AS due,
           sum(total_billed_amount) AS total_billed_amount,
           sum(total_collected_amount) AS total_collected_amount
    FROM (SELECT *, year(month_date)::INT AS report_year FROM mart_clinic_monthly_metrics)
    GROUP BY GROUPING SETS ((), (clinic_id), (month_date), (report_year), (report_year, province),
                            (report_year, province, clinic_id)))
