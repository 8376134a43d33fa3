, f AS (
    SELECT s.*,
           s.event_timestamp IS NULL AS missing_time,
           s.event_timestamp IS NOT NULL AND (s.event_date IS NULL OR s.event_date <> CAST(s.event_timestamp AS DATE)) AS date_mismatch,
           s.truck_id IS NULL OR NOT regexp_full_match(s.truck_id, 'TRK-[0-9]+') AS bad_truck,
           s.origin IS NULL OR s.origin NOT IN (SELECT city FROM locations) AS unknown_origin,
           NOT EXISTS (SELECT 1 FROM routes r WHERE r.origin = s.origin AND r.destination = s.destination) AS unknown_route,
           s.route_difficulty_index IS NULL OR s.route_difficulty_index NOT BETWEEN 1 AND 5 AS bad_difficulty,
           s.delay_minutes IS NULL OR s.delay_minutes < 0 OR s.delay_minutes > 1440 AS bad_delay
    FROM shipments s
), c AS (
    SELECT count(*) AS total,
           count(CASE WHEN missing_time THEN 1 END) AS missing_time,
           count(CASE WHEN date_mismatch THEN 1 END) AS date_mismatch,
           count(CASE WHEN bad_truck THEN 1 END) AS bad_truck,
           count(CASE WHEN unknown_origin THEN 1 END) AS unknown_origin,
           count(CASE WHEN unknown_route THEN 1 END) AS unknown_route,
           count(CASE WHEN bad_difficulty THEN 1 END) AS bad_difficulty,
           count(CASE WHEN bad_delay THEN 1 END) AS bad_delay,
           count(CASE WHEN missing_time OR date_mismatch OR bad_truck OR unknown_origin OR unknown_route
                           OR bad_difficulty OR bad_delay THEN 1 END) AS "any"
    FROM f
), l AS (
    UNPIVOT c ON missing_time, date_mismatch, bad_truck, unknown_origin, unknown_route, bad_difficulty,
                 bad_delay, "any" INTO NAME rule VALUE violations
)
SELECT rule, violations, CASE WHEN total > 0 THEN 100.0::DOUBLE * violations / total END AS pct FROM l
