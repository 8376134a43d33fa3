SELECT origin, count(*) AS shipments,
       count(CASE WHEN weather_severity_score >= 4 THEN 1 END) AS severe_shipments,
       100.0::DOUBLE * count(CASE WHEN weather_severity_score >= 4 THEN 1 END) / count(*) AS severe_pct,
       avg(CASE WHEN weather_severity_score >= 4 THEN delay_minutes END) AS avg_delay_severe,
       avg(CASE WHEN weather_severity_score < 4 THEN delay_minutes END) AS avg_delay_calm
FROM fact_build GROUP BY origin
