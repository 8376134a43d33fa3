SELECT city, date, count(DISTINCT fetch_id) AS versions,
       max(precipitation_mm) - min(precipitation_mm) AS precip_range,
       max(max_wind_kmh) - min(max_wind_kmh) AS wind_range,
       max(max_temp_c) - min(max_temp_c) AS temp_range,
       (max(precipitation_mm) - min(precipitation_mm) > 0 OR max(max_wind_kmh) - min(max_wind_kmh) > 0
        OR max(max_temp_c) - min(max_temp_c) > 0) AS revised
FROM weather_ingest GROUP BY city, date HAVING count(DISTINCT fetch_id) >= 2
