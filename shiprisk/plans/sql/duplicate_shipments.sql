SELECT shipment_id, event_timestamp, event_date, truck_id, origin, destination, route_difficulty_index,
       delay_minutes, count(*) AS copies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM shipments GROUP BY ALL HAVING count(*) >= 2
