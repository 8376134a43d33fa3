, r AS (
    SELECT *, date_trunc('hour', event_timestamp) AS window_start FROM shipments_ingest
    WHERE event_timestamp IS NOT NULL AND origin IS NOT NULL
)
SELECT * FROM r WHERE NOT (ingested_at < window_start + INTERVAL 3 HOUR)
