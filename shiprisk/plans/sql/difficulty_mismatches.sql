SELECT s.origin, s.destination, r.route_difficulty_index, count(*) AS shipments,
       count(CASE WHEN s.route_difficulty_index IS NULL THEN 1 END) AS missing,
       count(CASE WHEN s.route_difficulty_index IS NOT NULL AND s.route_difficulty_index <> r.route_difficulty_index THEN 1 END) AS mismatched
FROM shipments_ingest s JOIN routes r ON r.origin = s.origin AND r.destination = s.destination
GROUP BY 1, 2, 3
