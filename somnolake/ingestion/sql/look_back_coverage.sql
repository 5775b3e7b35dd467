-- Skipped rows by the days that they lie behind the mark, with running totals per feed.
-- inputs: marked_arrivals
WITH lags AS (
    SELECT feed, (mark::DATE - cursor_at::DATE)::INTEGER AS look_back_days, count(*) AS rows_skipped
    FROM marked_arrivals
    WHERE cursor_at <= mark
    GROUP BY ALL
), running AS (
    SELECT *, sum(rows_skipped) OVER (PARTITION BY feed ORDER BY look_back_days) AS so_far,
           sum(rows_skipped) OVER (PARTITION BY feed) AS in_all
    FROM lags
)
SELECT feed, look_back_days, rows_skipped, so_far::BIGINT AS rows_recovered,
       ((20000 * so_far + in_all) // (2 * in_all)) / 10000 AS share_recovered
FROM running
