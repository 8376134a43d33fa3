, b AS (
    SELECT risk_bucket, count(shipment_id) AS shipment_count,
           round_even(avg(delay_minutes) * 100, 0) / 100 AS avg_delay_mins,
           round_even(100.0::DOUBLE * sum(CASE WHEN is_delayed THEN 1 ELSE 0 END) / count(*) * 100, 0) / 100 AS delayed_percentage
    FROM risk_labels GROUP BY risk_bucket
), pairs AS (
    SELECT 'delay_risk_score' AS feature, delay_risk_score::DOUBLE AS x, delay_minutes::DOUBLE AS y FROM fact_build
    UNION ALL SELECT 'weather_severity_score', weather_severity_score, delay_minutes FROM fact_build
    UNION ALL SELECT 'route_difficulty_index', route_difficulty_index, delay_minutes FROM fact_build
), c AS (
    SELECT feature, CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
                THEN round_even(regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) * 1000, 0) / 1000 END AS r
    FROM pairs GROUP BY feature
), m AS (
    SELECT regr_count(delay_minutes, delay_risk_score)::BIGINT AS n,
           regr_sxx(delay_minutes, delay_risk_score) AS sxx, regr_syy(delay_minutes, delay_risk_score) AS syy,
           regr_sxy(delay_minutes, delay_risk_score) AS sxy,
           regr_avgx(delay_minutes, delay_risk_score) AS ax, regr_avgy(delay_minutes, delay_risk_score) AS ay
    FROM fact_build
)
SELECT 'bucket' AS section, risk_bucket AS item, 'shipment_count' AS metric, shipment_count::DOUBLE AS value FROM b
UNION ALL SELECT 'bucket', risk_bucket, 'avg_delay_mins', avg_delay_mins FROM b
UNION ALL SELECT 'bucket', risk_bucket, 'delayed_percentage', delayed_percentage FROM b
UNION ALL SELECT 'correlation', feature, 'r', r FROM c
UNION ALL SELECT 'trend', 'delay_risk_score', 'n', n::DOUBLE FROM m
UNION ALL SELECT 'trend', 'delay_risk_score', 'slope', CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END FROM m
UNION ALL SELECT 'trend', 'delay_risk_score', 'intercept', CASE WHEN n >= 2 AND sxx > 0 THEN ay - sxy / sxx * ax END FROM m
UNION ALL SELECT 'trend', 'delay_risk_score', 'r2', CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END FROM m
