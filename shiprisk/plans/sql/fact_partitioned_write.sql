SELECT *, CAST(event_timestamp AS DATE) AS event_day FROM fact_build
