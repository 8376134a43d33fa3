, b AS (
    SELECT * FROM shipments_upsert
    WHERE origin IS NOT NULL AND destination IS NOT NULL AND delay_minutes IS NOT NULL
), s AS (
    SELECT origin, destination, avg(delay_minutes) AS route_mean, stddev_pop(delay_minutes) AS route_std
    FROM b GROUP BY origin, destination
)
SELECT b.shipment_id, b.event_timestamp, b.origin, b.destination, b.delay_minutes, s.route_mean, s.route_std,
       (b.delay_minutes - s.route_mean) / s.route_std AS z
FROM b JOIN s USING (origin, destination)
WHERE s.route_std > 0 AND abs(b.delay_minutes - s.route_mean) > 3 * s.route_std
