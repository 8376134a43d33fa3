, d AS (
    SELECT event_timestamp, weather_severity_score::DOUBLE AS x1, route_difficulty_index::DOUBLE AS x2,
           delay_minutes::DOUBLE AS y
    FROM fact_build
    WHERE event_timestamp IS NOT NULL AND weather_severity_score IS NOT NULL
      AND route_difficulty_index IS NOT NULL AND delay_minutes IS NOT NULL
), tr AS (SELECT * FROM d WHERE event_timestamp < TIMESTAMP '2025-10-01 00:00:00'),
te AS (SELECT * FROM d WHERE event_timestamp >= TIMESTAMP '2025-10-01 00:00:00'),
m AS (
    SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
           var_pop(x1) AS s11, var_pop(x2) AS s22, var_pop(y) AS syy,
           covar_pop(x1, x2) AS s12, covar_pop(x1, y) AS c1, covar_pop(x2, y) AS c2
    FROM tr
), f AS (
    SELECT *, n >= 3 AND s11 > 0 AND s22 > 0 AND syy > 0 AND s11 * s22 - s12 * s12 > 1e-10 * s11 * s22 AS ok,
           (s22 * c1 - s12 * c2) / (s11 * s22 - s12 * s12) AS b1,
           (s11 * c2 - s12 * c1) / (s11 * s22 - s12 * s12) AS b2
    FROM m
), p AS (
    SELECT te.y, f.my - f.b1 * f.m1 - f.b2 * f.m2 + f.b1 * te.x1 + f.b2 * te.x2 AS pred, f.my AS base, f.ok
    FROM te, f
)
SELECT (SELECT n FROM f) AS n_train, (SELECT count(*) FROM te) AS n_test,
       CASE WHEN (SELECT ok FROM f) THEN (SELECT sqrt(avg(power(pred - y, 2))) FROM p) END AS rmse,
       CASE WHEN (SELECT ok FROM f) THEN (SELECT avg(abs(pred - y)) FROM p) END AS mae,
       CASE WHEN (SELECT ok FROM f) THEN (SELECT sqrt(avg(power(base - y, 2))) FROM p) END AS baseline_rmse,
       CASE WHEN (SELECT ok FROM f) THEN (SELECT CASE WHEN regr_sxx(y, pred) > 0 AND regr_syy(y, pred) > 0
            THEN regr_sxy(y, pred) / sqrt(regr_sxx(y, pred) * regr_syy(y, pred)) END FROM p) END AS test_correlation
