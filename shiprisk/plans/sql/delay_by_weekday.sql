SELECT CAST(isodow(event_timestamp) AS INTEGER) AS weekday, count(*) AS shipments,
       avg(delay_minutes) AS avg_delay,
       100.0::DOUBLE * count(CASE WHEN delay_minutes > 15 THEN 1 END) / count(*) AS delayed_pct
FROM fact_build_current WHERE event_timestamp IS NOT NULL GROUP BY 1
