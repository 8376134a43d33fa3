, s AS (
    SELECT k, k / 100.0::DOUBLE AS w,
           round(k / 100.0::DOUBLE * weather_severity_score + (1 - k / 100.0::DOUBLE) * route_difficulty_index, 2) AS score,
           delay_minutes::DOUBLE AS y
    FROM fact_build, range(101) t(k)
), c AS (
    SELECT k, w,
           CASE WHEN regr_sxx(y, score) > 0 AND regr_syy(y, score) > 0
                THEN regr_sxy(y, score) / sqrt(regr_sxx(y, score) * regr_syy(y, score)) END AS r
    FROM s GROUP BY k, w
), keyed AS (
    SELECT *, CASE WHEN r = 0 THEN 0
                   ELSE round(r / power(10, floor(log10(abs(r)))), 11) * power(10, floor(log10(abs(r)))) END AS key
    FROM c WHERE r IS NOT NULL
), best AS (
    SELECT w, r FROM keyed ORDER BY key DESC, w ASC LIMIT 1
)
SELECT best.w AS weather_weight, 1 - best.w AS route_weight, best.r AS correlation,
       (SELECT r FROM c WHERE k = 20) AS baseline_correlation
FROM (SELECT 1) one LEFT JOIN best ON true
