SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
       sum(precipitation_mm) AS total_precip_mm, max(max_wind_kmh) AS max_wind_kmh,
       avg(max_temp_c) AS avg_max_temp_c,
       count(CASE WHEN weather_severity_score >= 4 THEN 1 END) AS severe_days
FROM weather_severity GROUP BY 1, 2
