, m AS (
    SELECT regr_count(delay_minutes, delay_risk_score)::BIGINT AS n,
           regr_sxx(delay_minutes, delay_risk_score) AS sxx, regr_syy(delay_minutes, delay_risk_score) AS syy,
           regr_sxy(delay_minutes, delay_risk_score) AS sxy,
           regr_avgx(delay_minutes, delay_risk_score) AS ax, regr_avgy(delay_minutes, delay_risk_score) AS ay
    FROM fact_build
)
SELECT n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN ay - sxy / sxx * ax END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM m
