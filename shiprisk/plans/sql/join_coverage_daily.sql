, f AS (
    SELECT s.event_date,
           EXISTS (SELECT 1 FROM weather_latest w WHERE w.city = s.origin AND w.date = s.event_date) AS m
    FROM shipments_ingest s WHERE s.event_date IS NOT NULL
)
SELECT event_date, count(*) AS shipments, count(CASE WHEN m THEN 1 END) AS matched,
       100.0::DOUBLE * count(CASE WHEN m THEN 1 END) / count(*) AS match_pct
FROM f GROUP BY event_date
