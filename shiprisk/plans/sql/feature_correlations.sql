, pairs AS (
    SELECT 'delay_risk_score' AS feature, delay_risk_score::DOUBLE AS x, delay_minutes::DOUBLE AS y FROM fact_build
    UNION ALL SELECT 'weather_severity_score', weather_severity_score, delay_minutes FROM fact_build
    UNION ALL SELECT 'route_difficulty_index', route_difficulty_index, delay_minutes FROM fact_build
), c AS (
    SELECT feature,
           CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
                THEN round_even(regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) * 1000, 0) / 1000
           END AS correlation
    FROM pairs GROUP BY feature
)
SELECT feature, correlation,
       CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM c
