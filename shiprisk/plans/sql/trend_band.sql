, d AS (
    SELECT delay_risk_score::DOUBLE AS x, delay_minutes::DOUBLE AS y FROM fact_build
    WHERE delay_risk_score IS NOT NULL AND delay_minutes IS NOT NULL
), f AS (
    SELECT count(*) AS n, avg(x) AS mx, regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
           sum((x - (SELECT avg(x) FROM d)) * (x - (SELECT avg(x) FROM d))) AS s
    FROM d
), r AS (
    SELECT sum(power(y - a - b * x, 2)) AS see,
           sum(power(y - a - b * x, 2) * (x - mx)) AS seeu,
           sum(power(y - a - b * x, 2) * power(x - mx, 2)) AS seeuu
    FROM d, f
), g AS (
    SELECT (10 + 2 * i) / 10.0::DOUBLE AS x FROM range(21) t(i)
)
SELECT g.x,
       CASE WHEN f.n >= 2 AND f.s > 0 THEN f.a + f.b * g.x END AS fitted,
       CASE WHEN f.n >= 2 AND f.s > 0 THEN f.a + f.b * g.x - 1.96 * sqrt(
           r.see / (f.n * f.n) + 2 * (g.x - f.mx) * r.seeu / (f.n * f.s)
           + power(g.x - f.mx, 2) * r.seeuu / (f.s * f.s)) END AS lower,
       CASE WHEN f.n >= 2 AND f.s > 0 THEN f.a + f.b * g.x + 1.96 * sqrt(
           r.see / (f.n * f.n) + 2 * (g.x - f.mx) * r.seeu / (f.n * f.s)
           + power(g.x - f.mx, 2) * r.seeuu / (f.s * f.s)) END AS upper
FROM g, f, r
