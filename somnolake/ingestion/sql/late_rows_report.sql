-- Per extract, its mark and what that does to each row.
-- inputs: marked_arrivals
SELECT feed, received_at, mark, count(*) AS rows_received,
       count(*) FILTER (mark IS NULL OR cursor_at > mark) AS rows_loaded,
       count(*) FILTER (cursor_at = mark) AS skipped_equal,
       count(*) FILTER (cursor_at < mark) AS skipped_older,
       count(*) FILTER (mark IS NOT NULL AND cursor_at IS NULL) AS skipped_null
FROM marked_arrivals
GROUP BY ALL
