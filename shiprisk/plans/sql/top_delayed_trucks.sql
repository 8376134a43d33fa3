, t AS (
    SELECT truck_id, count(*) AS shipments, avg(delay_minutes) AS avg_delay
    FROM shipments_upsert WHERE truck_id IS NOT NULL AND delay_minutes IS NOT NULL
    GROUP BY truck_id HAVING count(*) >= 30
)
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, truck_id) AS INTEGER) AS rank,
       truck_id, shipments, avg_delay
FROM t ORDER BY avg_delay DESC, truck_id LIMIT 20
