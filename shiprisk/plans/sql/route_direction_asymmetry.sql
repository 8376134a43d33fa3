, r AS (
    SELECT origin, destination, count(*) AS n, avg(delay_minutes) AS a FROM shipments_upsert
    WHERE origin IS NOT NULL AND destination IS NOT NULL AND delay_minutes IS NOT NULL
    GROUP BY origin, destination
)
SELECT x.origin AS city_a, x.destination AS city_b, x.n AS n_ab, x.a AS avg_ab, y.n AS n_ba, y.a AS avg_ba,
       x.a - y.a AS diff
FROM r x JOIN r y ON x.origin = y.destination AND x.destination = y.origin
WHERE encode(x.origin) < encode(x.destination)
