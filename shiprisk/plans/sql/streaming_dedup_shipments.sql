SELECT shipment_id, event_timestamp, event_date, truck_id, origin, destination, route_difficulty_index,
       delay_minutes, min(ingested_at) AS ingested_at
FROM shipments_ingest GROUP BY ALL
