SELECT truck_id, CAST(event_timestamp AS DATE) AS day, count(*) AS shipments,
       CAST(sum(delay_minutes) AS BIGINT) AS total_delay_minutes
FROM shipments_upsert WHERE truck_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2
