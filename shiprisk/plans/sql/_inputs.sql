-- Shared inputs of the reference queries, written for DuckDB over the raw
-- tables registered as views (locations, routes, weather_responses, weather_forecasts, shipments).
-- Each query file selects from these names.
shipments_ingest AS (
    SELECT shipment_id,
           date_trunc('second', event_timestamp) AS event_timestamp,
           CASE WHEN event_timestamp IS NULL THEN event_date
                ELSE CAST(date_trunc('second', event_timestamp) AS DATE) END AS event_date,
           truck_id, origin, destination, route_difficulty_index, delay_minutes, ingested_at
    FROM shipments
),
shipments_upsert AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY shipment_id, event_timestamp
            ORDER BY ingested_at DESC NULLS LAST, delay_minutes DESC NULLS LAST,
                     route_difficulty_index DESC NULLS LAST, event_date DESC NULLS LAST,
                     truck_id DESC NULLS LAST, origin DESC NULLS LAST, destination DESC NULLS LAST) AS rn
        FROM shipments_ingest) WHERE rn = 1
),
response_json AS (
    SELECT *,
           CASE WHEN status IS NOT DISTINCT FROM 200 AND body IS NOT NULL AND json_valid(body)
                     AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM (SELECT 'past' AS days, fetch_id, city, fetched_at, status, body FROM weather_responses
          UNION ALL SELECT 'coming', forecast_id, city, fetched_at, status, body FROM weather_forecasts)
),
response_arrays AS (
    SELECT *,
           CASE WHEN j IS NOT NULL AND json_type(j, '$.daily.time') = 'ARRAY'
                THEN json_extract(j, '$.daily.time') END AS t,
           CASE WHEN j IS NOT NULL AND json_type(j, '$.daily.precipitation_sum') = 'ARRAY'
                THEN json_extract(j, '$.daily.precipitation_sum') END AS a_p,
           CASE WHEN j IS NOT NULL AND json_type(j, '$.daily.wind_speed_10m_max') = 'ARRAY'
                THEN json_extract(j, '$.daily.wind_speed_10m_max') END AS a_w,
           CASE WHEN j IS NOT NULL AND json_type(j, '$.daily.temperature_2m_max') = 'ARRAY'
                THEN json_extract(j, '$.daily.temperature_2m_max') END AS a_t
    FROM response_json
),
answer_verdicts AS (
    SELECT days, fetch_id, city, fetched_at, status, t, a_p, a_w, a_t,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'failed_status'
                WHEN j IS NULL THEN 'not_json'
                WHEN t IS NULL OR json_array_length(t) = 0 THEN 'no_days'
                WHEN a_p IS NULL OR a_w IS NULL OR a_t IS NULL THEN 'missing_metric'
                WHEN json_array_length(a_p) < json_array_length(t)
                  OR json_array_length(a_w) < json_array_length(t)
                  OR json_array_length(a_t) < json_array_length(t) THEN 'short_metric'
                ELSE 'ok' END AS verdict
    FROM response_arrays
),
response_verdicts AS (
    SELECT * EXCLUDE (days) FROM answer_verdicts WHERE days = 'past'
),
daily_values AS (
    SELECT days, fetch_id, city, fetched_at, CAST(i AS INTEGER) AS day_index,
           TRY_CAST(json_extract_string(t, '$[' || i || ']') AS DATE) AS date,
           COALESCE(TRY_CAST(json_extract_string(a_p, '$[' || i || ']') AS DOUBLE), 0.0) AS precipitation_mm,
           COALESCE(TRY_CAST(json_extract_string(a_w, '$[' || i || ']') AS DOUBLE), 0.0) AS max_wind_kmh,
           COALESCE(TRY_CAST(json_extract_string(a_t, '$[' || i || ']') AS DOUBLE), 0.0) AS max_temp_c
    FROM (SELECT *, unnest(range(CAST(json_array_length(t) AS BIGINT))) AS i
          FROM answer_verdicts WHERE verdict = 'ok')
),
weather_ingest AS (
    SELECT * EXCLUDE (days) FROM daily_values WHERE days = 'past'
),
forecast_ingest AS (
    SELECT * EXCLUDE (days), CASE WHEN precipitation_mm > 20 OR max_wind_kmh > 60 THEN 5
                                  WHEN precipitation_mm > 10 OR max_wind_kmh > 40 THEN 4
                                  WHEN precipitation_mm > 5 OR max_wind_kmh > 25 THEN 3
                                  WHEN precipitation_mm > 0 OR max_wind_kmh > 15 THEN 2 ELSE 1 END AS severity
    FROM daily_values WHERE days = 'coming'
),
weather_latest AS (
    SELECT city, date, precipitation_mm, max_wind_kmh, max_temp_c, fetch_id, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY city, date
                                     ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC NULLS LAST,
                                              day_index ASC) AS rn
        FROM weather_ingest) WHERE rn = 1
),
weather_severity AS (
    SELECT *, CASE WHEN precipitation_mm > 20 OR max_wind_kmh > 60 THEN 5
                   WHEN precipitation_mm > 10 OR max_wind_kmh > 40 THEN 4
                   WHEN precipitation_mm > 5 OR max_wind_kmh > 25 THEN 3
                   WHEN precipitation_mm > 0 OR max_wind_kmh > 15 THEN 2
                   ELSE 1 END AS weather_severity_score
    FROM weather_latest
),
fact_build AS (
    SELECT s.shipment_id, s.event_timestamp, s.truck_id, s.origin, s.destination, s.delay_minutes,
           w.weather_severity_score, s.route_difficulty_index,
           round(0.2::DOUBLE * w.weather_severity_score + 0.8::DOUBLE * s.route_difficulty_index, 2)
               AS delay_risk_score
    FROM shipments_ingest s JOIN weather_severity w ON s.origin = w.city AND s.event_date = w.date
),
fact_build_current AS (
    SELECT s.shipment_id, s.event_timestamp, s.truck_id, s.origin, s.destination, s.delay_minutes,
           w.weather_severity_score, s.route_difficulty_index,
           round(0.2::DOUBLE * w.weather_severity_score + 0.8::DOUBLE * s.route_difficulty_index, 2)
               AS delay_risk_score
    FROM shipments_upsert s JOIN weather_severity w ON s.origin = w.city AND s.event_date = w.date
),
risk_labels AS (
    SELECT *, CASE WHEN delay_risk_score < 2.5 THEN '1 - Low Risk'
                   WHEN delay_risk_score < 3.8 THEN '2 - Medium Risk'
                   ELSE '3 - High Risk' END AS risk_bucket,
              COALESCE(delay_minutes > 15, false) AS is_delayed
    FROM fact_build
)
