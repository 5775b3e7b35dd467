-- The chain's figures month by month.
-- inputs: mart_totals
SELECT month_date, strftime(month_date, '%Y-%m') AS month_year, total_appointments, total_studies,
       COLUMNS('_rate$')
FROM mart_totals WHERE grain = 'month' AND month_date IS NOT NULL
