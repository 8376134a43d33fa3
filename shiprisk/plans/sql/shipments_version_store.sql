, versions AS (
    SELECT * FROM shipments_ingest
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id, event_timestamp, ingested_at
        ORDER BY delay_minutes DESC NULLS LAST, route_difficulty_index DESC NULLS LAST, event_date DESC NULLS LAST,
                 truck_id DESC NULLS LAST, origin DESC NULLS LAST, destination DESC NULLS LAST) = 1
)
SELECT *, lead(ingested_at) OVER (PARTITION BY shipment_id, event_timestamp ORDER BY ingested_at) AS replaced_at FROM versions
