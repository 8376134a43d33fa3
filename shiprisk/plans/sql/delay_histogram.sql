SELECT CAST(5 * floor(delay_minutes / 5.0) AS INTEGER) AS bin_start, count(*) AS n
FROM shipments_upsert WHERE delay_minutes IS NOT NULL GROUP BY 1
