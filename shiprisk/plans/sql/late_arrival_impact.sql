, m AS (
    SELECT s.event_date, s.ingested_at FROM shipments_ingest s
    JOIN (SELECT DISTINCT city, date FROM weather_latest) w ON s.origin = w.city AND s.event_date = w.date
)
SELECT event_date, count(*) AS fact_rows,
       count(CASE WHEN ingested_at >= CAST(event_date + 1 AS TIMESTAMP) THEN 1 END) AS missed_by_daily_run,
       100.0::DOUBLE * count(CASE WHEN ingested_at >= CAST(event_date + 1 AS TIMESTAMP) THEN 1 END) / count(*) AS missed_pct
FROM m GROUP BY event_date
