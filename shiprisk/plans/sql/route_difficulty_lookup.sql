SELECT s.shipment_id, s.event_timestamp, s.event_date, s.truck_id, s.origin, s.destination,
       r.route_difficulty_index, s.delay_minutes, s.ingested_at, s.route_difficulty_index AS source_difficulty
FROM shipments_ingest s LEFT JOIN routes r ON r.origin = s.origin AND r.destination = s.destination
