SELECT origin, destination, count(*) AS shipments,
       count(CASE WHEN delay_minutes > 15 THEN 1 END) AS delayed_shipments,
       avg(delay_minutes) AS avg_delay, max(delay_minutes) AS max_delay,
       100.0::DOUBLE * count(CASE WHEN delay_minutes > 15 THEN 1 END) / count(*) AS delayed_percentage
FROM shipments_upsert WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination
