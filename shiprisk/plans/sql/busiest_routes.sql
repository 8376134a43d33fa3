, r AS (
    SELECT origin, destination, count(*) AS shipments FROM shipments_upsert
    WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY origin, destination
)
SELECT CAST(row_number() OVER (ORDER BY shipments DESC, origin, destination) AS INTEGER) AS rank,
       origin, destination, shipments,
       100.0::DOUBLE * shipments / (SELECT count(*) FROM shipments_upsert) AS share_pct
FROM r ORDER BY shipments DESC, origin, destination LIMIT 10
