, ws AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY fetched_at DESC, fetch_id DESC, day_index) AS rn
        FROM weather_ingest WHERE fetched_at < TIMESTAMP '2025-07-01 00:00:00') WHERE rn = 1
), sv AS (
    SELECT *, CASE WHEN precipitation_mm > 20 OR max_wind_kmh > 60 THEN 5
                   WHEN precipitation_mm > 10 OR max_wind_kmh > 40 THEN 4
                   WHEN precipitation_mm > 5 OR max_wind_kmh > 25 THEN 3
                   WHEN precipitation_mm > 0 OR max_wind_kmh > 15 THEN 2 ELSE 1 END AS sev
    FROM ws
)
SELECT s.shipment_id, s.event_timestamp, s.truck_id, s.origin, s.destination, s.delay_minutes,
       w.sev AS weather_severity_score, s.route_difficulty_index,
       round(0.2::DOUBLE * w.sev + 0.8::DOUBLE * s.route_difficulty_index, 2) AS delay_risk_score
FROM shipments_ingest s JOIN sv w ON s.origin = w.city AND s.event_date = w.date
WHERE s.ingested_at < TIMESTAMP '2025-07-01 00:00:00'
  AND s.event_date BETWEEN DATE '2025-06-30' - 30 AND DATE '2025-06-30'
