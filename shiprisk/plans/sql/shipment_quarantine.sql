, f AS (
    SELECT s.*, list_sort(list_filter([
           CASE WHEN s.event_timestamp IS NULL THEN 'missing_time' END,
           CASE WHEN s.event_timestamp IS NOT NULL AND (s.event_date IS NULL OR s.event_date <> CAST(s.event_timestamp AS DATE)) THEN 'date_mismatch' END,
           CASE WHEN s.truck_id IS NULL OR NOT regexp_full_match(s.truck_id, 'TRK-[0-9]+') THEN 'bad_truck' END,
           CASE WHEN s.origin IS NULL OR s.origin NOT IN (SELECT city FROM locations) THEN 'unknown_origin' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM routes r WHERE r.origin = s.origin AND r.destination = s.destination) THEN 'unknown_route' END,
           CASE WHEN s.route_difficulty_index IS NULL OR s.route_difficulty_index NOT BETWEEN 1 AND 5 THEN 'bad_difficulty' END,
           CASE WHEN s.delay_minutes IS NULL OR s.delay_minutes < 0 OR s.delay_minutes > 1440 THEN 'bad_delay' END
         ], lambda x: x IS NOT NULL)) AS reasons
    FROM shipments s
)
SELECT * FROM f WHERE len(reasons) > 0
