SELECT weather_severity_score, count(*) AS shipments, avg(delay_minutes) AS avg_delay,
       100.0::DOUBLE * count(CASE WHEN delay_minutes > 15 THEN 1 END) / count(*) AS delayed_percentage
FROM fact_build GROUP BY 1
