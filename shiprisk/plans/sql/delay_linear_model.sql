, d AS (
    SELECT weather_severity_score::DOUBLE AS x1, route_difficulty_index::DOUBLE AS x2, delay_minutes::DOUBLE AS y
    FROM fact_build
    WHERE weather_severity_score IS NOT NULL AND route_difficulty_index IS NOT NULL AND delay_minutes IS NOT NULL
), m AS (
    SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
           var_pop(x1) AS s11, var_pop(x2) AS s22, var_pop(y) AS syy,
           covar_pop(x1, x2) AS s12, covar_pop(x1, y) AS c1, covar_pop(x2, y) AS c2
    FROM d
), s AS (
    SELECT *, s11 * s22 - s12 * s12 AS det,
           n >= 3 AND s11 > 0 AND s22 > 0 AND syy > 0 AND s11 * s22 - s12 * s12 > 1e-10 * s11 * s22 AS ok
    FROM m
), b AS (
    SELECT *, (s22 * c1 - s12 * c2) / det AS b1, (s11 * c2 - s12 * c1) / det AS b2 FROM s
), r AS (
    SELECT b.*, (SELECT sum(power(d.y - (b.my - b.b1 * b.m1 - b.b2 * b.m2) - b.b1 * d.x1 - b.b2 * d.x2, 2)) FROM d) AS sse,
           (SELECT sum(power(d.y - b.my, 2)) FROM d) AS sst
    FROM b
)
SELECT n, CASE WHEN ok THEN my - b1 * m1 - b2 * m2 END AS intercept,
       CASE WHEN ok THEN b1 END AS coef_severity, CASE WHEN ok THEN b2 END AS coef_difficulty,
       CASE WHEN ok THEN 1 - sse / sst END AS r2
FROM r
