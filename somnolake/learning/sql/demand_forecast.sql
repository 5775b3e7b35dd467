-- Each clinic's line through its 24 months from January 2023, extended by three.
-- inputs: stg_appointments
WITH history AS (
    SELECT *, (SELECT count(*) FROM stg_appointments
               WHERE clinic_id = grid.clinic_id
                 AND datediff('month', DATE '2023-01-01', appointment_date) = step) AS booked
    FROM (SELECT DISTINCT clinic_id, unnest(range(24)) AS step FROM clinics
          WHERE clinic_id IS NOT NULL) AS grid
), trends AS (
    SELECT clinic_id, regr_intercept(booked, step) AS base, regr_slope(booked, step) AS slope,
           unnest(range(24, 27)) AS ahead
    FROM history GROUP BY clinic_id
)
SELECT clinic_id, (DATE '2023-01-01' + to_months(ahead::INT))::DATE AS month_date,
       greatest(0, base + slope * ahead) AS forecast_appointments
FROM trends
