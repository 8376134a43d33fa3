SELECT s.shipment_id, s.event_timestamp, s.truck_id, s.origin, s.destination, s.delay_minutes,
       f.severity AS weather_severity_score, s.route_difficulty_index,
       round(0.2::DOUBLE * f.severity + 0.8::DOUBLE * s.route_difficulty_index, 2) AS delay_risk_score,
       f.fetch_id AS forecast_id, date_diff('microsecond', f.fetched_at, s.event_timestamp) / 3.6e9 AS lead_hours
FROM shipments_upsert s
JOIN forecast_ingest f ON f.city = s.origin AND f.date = s.event_date AND f.fetched_at <= s.event_timestamp
QUALIFY row_number() OVER (PARTITION BY s.shipment_id, s.event_timestamp
                           ORDER BY f.fetched_at DESC, f.fetch_id DESC, f.day_index) = 1
