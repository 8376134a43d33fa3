SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour, count(*) AS shipments,
       count(CASE WHEN delay_minutes = 0 THEN 1 END) AS on_time,
       100.0::DOUBLE * count(CASE WHEN delay_minutes = 0 THEN 1 END) / count(*) AS on_time_pct
FROM shipments_upsert WHERE event_timestamp IS NOT NULL AND delay_minutes IS NOT NULL GROUP BY 1
