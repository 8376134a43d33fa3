SELECT s.shipment_id, s.event_timestamp, s.truck_id, s.origin, s.destination, s.delay_minutes,
       w.weather_severity_score, r.route_difficulty_index,
       round(0.2::DOUBLE * w.weather_severity_score + 0.8::DOUBLE * r.route_difficulty_index, 2) AS delay_risk_score,
       s.route_difficulty_index AS source_difficulty
FROM shipments_ingest s
JOIN weather_severity w ON s.origin = w.city AND s.event_date = w.date
LEFT JOIN routes r ON r.origin = s.origin AND r.destination = s.destination
