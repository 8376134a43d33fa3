, r AS (
    SELECT *, date_trunc('hour', event_timestamp) AS ws FROM shipments_ingest
    WHERE event_timestamp IS NOT NULL AND origin IS NOT NULL
)
SELECT origin, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS shipments,
       count(CASE WHEN delay_minutes > 15 THEN 1 END) AS delayed, avg(delay_minutes) AS avg_delay
FROM r WHERE ingested_at < ws + INTERVAL 3 HOUR GROUP BY origin, ws
