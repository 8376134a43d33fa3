, missing AS (
    SELECT origin AS city, event_date AS date, count(*) AS n FROM shipments_upsert
    WHERE origin IN (SELECT city FROM locations) AND event_date IS NOT NULL
      AND (origin, event_date) NOT IN (SELECT (city, date) FROM weather_latest WHERE date IS NOT NULL)
    GROUP BY ALL
), calls AS (
    WITH RECURSIVE planned(city, start_date) AS (
        SELECT city, min(date) FROM missing GROUP BY city
        UNION ALL
        SELECT p.city, min(m.date) FROM planned p JOIN missing m ON m.city = p.city AND m.date > p.start_date + 30 GROUP BY ALL
    )
    SELECT DISTINCT * FROM planned
)
SELECT c.city, start_date, start_date + 30 AS end_date, CAST(count(*) AS INTEGER) AS missing_days, CAST(sum(n) AS BIGINT) AS shipments
FROM calls c JOIN missing m ON m.city = c.city AND m.date BETWEEN start_date AND start_date + 30
GROUP BY c.city, start_date
