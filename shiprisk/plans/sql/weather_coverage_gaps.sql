, cal AS (
    SELECT l.city, CAST(d AS DATE) AS date
    FROM locations l, range(DATE '2025-01-01', DATE '2025-12-31' + 1, INTERVAL 1 DAY) t(d)
), miss AS (
    SELECT c.city, c.date FROM cal c
    WHERE NOT EXISTS (SELECT 1 FROM weather_latest w WHERE w.city = c.city AND w.date = c.date)
), g AS (
    SELECT city, date, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS grp FROM miss
)
SELECT city, min(date) AS gap_start, max(date) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY city, grp
