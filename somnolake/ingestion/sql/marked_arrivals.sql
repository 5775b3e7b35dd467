-- Every row of the incremental feeds, with the mark that earlier extracts of its feed left.
WITH arrivals AS (
    SELECT 'patients' AS feed, received_at, updated_at AS cursor_at FROM patients UNION ALL
    SELECT 'appointments', received_at, created_at FROM appointments UNION ALL
    SELECT 'sleep_studies', received_at, created_at FROM sleep_studies UNION ALL
    SELECT 'clinician_notes', received_at, created_at FROM clinician_notes
)
SELECT *, (SELECT max(cursor_at) FROM arrivals AS earlier
           WHERE earlier.feed = arrivals.feed AND earlier.received_at < arrivals.received_at
          ) AS mark
FROM arrivals
