SELECT origin, route_difficulty_index, weather_severity_score, count(*) AS shipments,
       avg(delay_minutes) AS avg_delay,
       100.0::DOUBLE * count(CASE WHEN delay_minutes > 15 THEN 1 END) / count(*) AS delayed_pct
FROM fact_build WHERE route_difficulty_index IS NOT NULL
GROUP BY origin, route_difficulty_index, weather_severity_score
