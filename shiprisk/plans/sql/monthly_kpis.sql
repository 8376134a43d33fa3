SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS month, count(*) AS shipments,
       CASE WHEN count(delay_minutes) > 0
            THEN 100.0::DOUBLE * count(CASE WHEN delay_minutes = 0 THEN 1 END) / count(delay_minutes) END AS on_time_pct,
       CASE WHEN count(delay_minutes) > 0
            THEN 100.0::DOUBLE * count(CASE WHEN delay_minutes > 15 THEN 1 END) / count(delay_minutes) END AS delayed_pct,
       avg(delay_minutes) AS avg_delay, avg(delay_risk_score) AS avg_risk_score
FROM fact_build_current GROUP BY 1
