, sums AS (
    SELECT delay_risk_score AS x, count(*) AS n, sum(delay_minutes)::DOUBLE AS y, sum(delay_minutes::DOUBLE * delay_minutes) AS yy
    FROM fact_build WHERE delay_risk_score IS NOT NULL AND delay_minutes IS NOT NULL GROUP BY 1
), total AS (
    SELECT sum(yy) - sum(y) * sum(y) / sum(n) AS spread, sum(yy) AS yy, count(*) AS scores FROM sums
), pairs AS (
    SELECT a.x AS a, b.x AS b, false AS given FROM sums a JOIN sums b ON a.x < b.x WHERE a.x > (SELECT min(x) FROM sums)
    UNION ALL SELECT 2.5, 3.8, true
), buckets AS (
    SELECT a, b, given, (s.x >= a)::INT + (s.x >= b)::INT AS bucket, sum(y) * sum(y) / sum(n) AS explained
    FROM pairs, sums s GROUP BY ALL
), shares AS (
    SELECT a, b, given, 1 - (any_value(yy) - sum(explained)) / any_value(spread) AS share
    FROM buckets, total WHERE scores >= 3 AND spread > 1e-9 GROUP BY a, b, given
), best AS (
    SELECT * FROM shares WHERE NOT given AND share >= (SELECT max(share) FROM shares WHERE NOT given) - 1e-9
    ORDER BY a, b LIMIT 1
)
SELECT (SELECT a FROM best)::DOUBLE AS low_cut, (SELECT b FROM best)::DOUBLE AS high_cut,
       (SELECT share FROM best) AS explained_share, (SELECT share FROM shares WHERE given) AS current_share
