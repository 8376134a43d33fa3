, runs AS (
    SELECT CAST(unnest(range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)) AS DATE) AS run_date
), weather AS (
    SELECT r.run_date, w.city, w.date, CASE WHEN precipitation_mm > 20 OR max_wind_kmh > 60 THEN 5
                                            WHEN precipitation_mm > 10 OR max_wind_kmh > 40 THEN 4
                                            WHEN precipitation_mm > 5 OR max_wind_kmh > 25 THEN 3
                                            WHEN precipitation_mm > 0 OR max_wind_kmh > 15 THEN 2 ELSE 1 END AS sev
    FROM runs r JOIN weather_ingest w ON w.date BETWEEN r.run_date - 30 AND r.run_date AND w.fetched_at < r.run_date + 1
    QUALIFY row_number() OVER (PARTITION BY run_date, city, date ORDER BY fetched_at DESC, fetch_id DESC, day_index) = 1
), published AS (
    SELECT w.run_date, s.delay_minutes, w.sev,
           round(0.2::DOUBLE * w.sev + 0.8::DOUBLE * s.route_difficulty_index, 2) AS risk
    FROM weather w JOIN shipments_ingest s ON s.origin = w.city AND s.event_date = w.date
    WHERE s.ingested_at < w.run_date + 1
)
SELECT run_date, count(sev) AS fact_rows, count(CASE WHEN delay_minutes > 15 THEN 1 END) AS delayed,
       avg(delay_minutes) AS avg_delay, avg(sev) AS avg_severity, avg(risk) AS avg_risk_score
FROM runs LEFT JOIN published USING (run_date) GROUP BY run_date
