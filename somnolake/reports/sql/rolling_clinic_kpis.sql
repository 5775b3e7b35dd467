-- Each clinic-month with its last three months and the same month a year before.
-- inputs: mart_clinic_monthly_metrics
WITH months AS (
    SELECT DISTINCT ON (clinic_id, month_date) *
    FROM mart_clinic_monthly_metrics WHERE month_date IS NOT NULL
)
SELECT clinic_id, month_date, total_appointments, booked::BIGINT AS appointments_3m,
       (20000 * seen + booked) // nullif(2 * booked, 0) / 10000 AS completion_rate_3m,
       (20000 * followed + due) // nullif(2 * due, 0) / 10000 AS followup_rate_3m,
       (SELECT total_appointments FROM months
        WHERE clinic_id = this.clinic_id AND month_date = this.month_date - INTERVAL 12 MONTH)
           AS appointments_year_before
FROM months AS this,
LATERAL (
    SELECT sum(total_appointments) AS booked, sum(completed_appointments) AS seen,
           sum(patients_with_followup_30d) AS followed, sum(patients_needing_followup) AS due
    FROM months
    WHERE clinic_id = this.clinic_id
      AND month_date BETWEEN this.month_date - INTERVAL 2 MONTH AND this.month_date)
