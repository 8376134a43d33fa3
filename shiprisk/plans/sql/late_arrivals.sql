SELECT shipment_id, event_timestamp, ingested_at, origin,
       date_diff('microsecond', event_timestamp, ingested_at) / 3600000000.0::DOUBLE AS lag_hours
FROM shipments
WHERE event_timestamp IS NOT NULL AND date_diff('microsecond', event_timestamp, ingested_at) > 86400000000
