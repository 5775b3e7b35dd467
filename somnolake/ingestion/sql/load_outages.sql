-- Runs of failed attempts, told apart by the number of successes before them.
SELECT source_name, first(log_id ORDER BY ingested_at, log_id) AS first_log_id,
       min(ingested_at) AS started_at, max(ingested_at) AS last_failed_at,
       count(*) AS failed_attempts, last(next_at ORDER BY ingested_at, log_id) AS recovered_at
FROM (
    SELECT *, count(*) FILTER (status = 'success') OVER attempts AS successes,
           lead(ingested_at) OVER attempts AS next_at
    FROM ingestion_log WHERE ingested_at IS NOT NULL
    WINDOW attempts AS (PARTITION BY source_name ORDER BY ingested_at, log_id))
WHERE status <> 'success'
GROUP BY source_name, successes
