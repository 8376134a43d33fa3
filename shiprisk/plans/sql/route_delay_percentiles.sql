, v AS (
    SELECT origin, destination, delay_minutes AS d,
           row_number() OVER (PARTITION BY origin, destination ORDER BY delay_minutes) AS pos,
           count(*) OVER (PARTITION BY origin, destination) AS n
    FROM shipments_upsert
    WHERE origin IS NOT NULL AND destination IS NOT NULL AND delay_minutes IS NOT NULL
)
SELECT origin, destination, max(n) AS n,
       min(CASE WHEN pos * 100 >= n * 50 THEN d END) AS p50,
       min(CASE WHEN pos * 100 >= n * 90 THEN d END) AS p90,
       min(CASE WHEN pos * 100 >= n * 99 THEN d END) AS p99
FROM v GROUP BY origin, destination
