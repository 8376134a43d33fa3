SELECT weather_severity_score, route_difficulty_index,
       grouping(weather_severity_score) = 1 AS all_severity,
       grouping(route_difficulty_index) = 1 AS all_difficulty,
       count(*) AS shipments, avg(delay_minutes) AS avg_delay
FROM fact_build GROUP BY CUBE (weather_severity_score, route_difficulty_index)
