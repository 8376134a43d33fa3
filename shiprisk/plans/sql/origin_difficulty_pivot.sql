SELECT origin,
       count(CASE WHEN route_difficulty_index = 1 THEN 1 END) AS d1,
       count(CASE WHEN route_difficulty_index = 2 THEN 1 END) AS d2,
       count(CASE WHEN route_difficulty_index = 3 THEN 1 END) AS d3,
       count(CASE WHEN route_difficulty_index = 4 THEN 1 END) AS d4,
       count(CASE WHEN route_difficulty_index = 5 THEN 1 END) AS d5,
       count(CASE WHEN route_difficulty_index IS NULL OR route_difficulty_index NOT BETWEEN 1 AND 5 THEN 1 END) AS other,
       count(*) AS total
FROM shipments_upsert WHERE origin IS NOT NULL GROUP BY origin
