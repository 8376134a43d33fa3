SELECT f.city, count(*) AS pairs,
       avg(abs(f.precipitation_mm - o.precipitation_mm)) AS mae_precip,
       avg(abs(f.max_wind_kmh - o.max_wind_kmh)) AS mae_wind,
       avg(abs(f.max_temp_c - o.max_temp_c)) AS mae_temp,
       avg(f.max_temp_c - o.max_temp_c) AS bias_temp
FROM weather_ingest f JOIN weather_latest o ON o.city = f.city AND o.date = f.date
WHERE f.date = CAST(f.fetched_at AS DATE) AND CAST(o.fetched_at AS DATE) > o.date
GROUP BY f.city
