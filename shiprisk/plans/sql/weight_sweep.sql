, s AS (
    SELECT k / 10.0::DOUBLE AS w,
           round(k / 10.0::DOUBLE * weather_severity_score + (1 - k / 10.0::DOUBLE) * route_difficulty_index, 2) AS score,
           delay_minutes::DOUBLE AS y
    FROM fact_build, range(11) t(k)
), c AS (
    SELECT w, 1 - w AS route_weight,
           CASE WHEN regr_sxx(y, score) > 0 AND regr_syy(y, score) > 0
                THEN round_even(regr_sxy(y, score) / sqrt(regr_sxx(y, score) * regr_syy(y, score)) * 1000, 0) / 1000
           END AS correlation
    FROM s GROUP BY w
)
SELECT w AS weather_weight, route_weight, correlation,
       CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, w) AS INTEGER) AS rank
FROM c
