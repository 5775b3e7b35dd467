-- Attempts per source and day, with the last success up to that day.
SELECT *, (SELECT max(ingested_at) FROM ingestion_log
           WHERE source_name = days.source_name AND status = 'success'
             AND ingested_at::DATE <= load_date) AS last_success_at
FROM (
    SELECT source_name, ingested_at::DATE AS load_date, count(*) AS attempts,
           count(*) FILTER (status <> 'success') AS failures,
           ifnull(sum(rows_ingested) FILTER (status = 'success'), 0)::BIGINT AS rows_ingested
    FROM ingestion_log WHERE ingested_at IS NOT NULL GROUP BY ALL
) AS days
