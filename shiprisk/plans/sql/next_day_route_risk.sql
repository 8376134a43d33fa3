, evening AS (
    SELECT * FROM forecast_ingest WHERE fetched_at < date
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY fetched_at DESC, fetch_id DESC, day_index) = 1
), scored AS (
    SELECT r.origin, r.destination, e.date, e.fetch_id AS forecast_id, e.severity AS weather_severity_score,
           r.route_difficulty_index,
           round(0.2::DOUBLE * e.severity + 0.8::DOUBLE * r.route_difficulty_index, 2) AS delay_risk_score
    FROM routes r JOIN evening e ON e.city = r.origin
)
SELECT *, CASE WHEN delay_risk_score < 2.5 THEN '1 - Low Risk' WHEN delay_risk_score < 3.8 THEN '2 - Medium Risk'
               ELSE '3 - High Risk' END AS risk_bucket
FROM scored
