, delays AS (
    SELECT r.origin, r.destination, r.route_difficulty_index AS level, count(s.delay_minutes) AS n, sum(s.delay_minutes) AS total
    FROM routes r LEFT JOIN shipments_upsert s ON s.origin = r.origin AND s.destination = r.destination GROUP BY ALL
), levels AS (
    SELECT level, sum(total) / sum(n) AS delay FROM delays GROUP BY level HAVING sum(n) > 0
), distances AS (
    SELECT d.*, l.level AS other, abs(l.delay - d.total / d.n) AS off FROM delays d, levels l WHERE d.n > 0
), near AS (
    SELECT * FROM distances QUALIFY off <= min(off) OVER (PARTITION BY origin, destination) + 1e-6
), best AS (
    SELECT origin, destination, other FROM near
    QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY other <> level, other) = 1
)
SELECT d.origin, d.destination, d.level AS route_difficulty_index, d.n AS shipments,
       CASE WHEN d.n > 0 THEN (d.total / d.n)::DOUBLE END AS avg_delay, b.other AS suggested_difficulty
FROM delays d LEFT JOIN best b ON b.origin = d.origin AND b.destination = d.destination
