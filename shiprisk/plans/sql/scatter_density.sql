SELECT delay_risk_score, delay_minutes, count(*) AS n FROM fact_build
WHERE delay_risk_score IS NOT NULL AND delay_minutes IS NOT NULL
GROUP BY 1, 2
