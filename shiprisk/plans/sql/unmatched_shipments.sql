SELECT s.*,
       CASE WHEN s.origin IS NULL THEN 'null_origin'
            WHEN s.event_date IS NULL THEN 'null_date'
            WHEN s.origin NOT IN (SELECT city FROM weather_latest) THEN 'unknown_city'
            ELSE 'no_weather_that_day' END AS reason
FROM shipments_ingest s
WHERE NOT EXISTS (SELECT 1 FROM weather_latest w WHERE w.city = s.origin AND w.date = s.event_date)
