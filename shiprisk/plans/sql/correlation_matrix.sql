, v AS (
    SELECT delay_minutes::DOUBLE AS delay_minutes, delay_risk_score::DOUBLE AS delay_risk_score,
           weather_severity_score::DOUBLE AS weather_severity_score,
           route_difficulty_index::DOUBLE AS route_difficulty_index
    FROM fact_build
), l AS (
    SELECT r, k, val FROM (SELECT row_number() OVER () AS r, * FROM v)
    UNPIVOT INCLUDE NULLS (val FOR k IN (delay_minutes, delay_risk_score, weather_severity_score,
                                         route_difficulty_index))
), p AS (
    SELECT a.k AS x, b.k AS y, b.val AS yv, a.val AS xv FROM l a JOIN l b ON a.r = b.r
)
SELECT x, y, regr_count(yv, xv)::BIGINT AS n,
       CASE WHEN regr_sxx(yv, xv) > 0 AND regr_syy(yv, xv) > 0
            THEN round_even(regr_sxy(yv, xv) / sqrt(regr_sxx(yv, xv) * regr_syy(yv, xv)) * 1000, 0) / 1000
       END AS correlation
FROM p GROUP BY x, y
