, d AS (
    SELECT origin, CAST(event_timestamp AS DATE) AS day, count(*) AS shipments,
           sum(delay_minutes) AS s, count(delay_minutes) AS c
    FROM fact_build_current WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT a.origin, a.day, a.shipments, CASE WHEN a.c > 0 THEN a.s / a.c END AS avg_delay,
       (SELECT CASE WHEN sum(b.c) > 0 THEN sum(b.s) / sum(b.c) END FROM d b
        WHERE b.origin = a.origin AND b.day BETWEEN a.day - 6 AND a.day) AS rolling_7d_avg_delay
FROM d a
