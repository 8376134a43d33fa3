, relevant AS (
    SELECT * FROM forecast_ingest WHERE date - CAST(fetched_at AS DATE) IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY fetch_id, date ORDER BY day_index) = 1
), followed AS (
    SELECT fetch_id AS forecast_id, city, fetched_at, date, precipitation_mm, max_wind_kmh, severity AS weather_severity_score,
           lag(severity) OVER (PARTITION BY city, date ORDER BY fetched_at, fetch_id) AS previous_severity
    FROM relevant
)
SELECT * FROM followed WHERE weather_severity_score >= 4 AND weather_severity_score > coalesce(previous_severity, 0)
