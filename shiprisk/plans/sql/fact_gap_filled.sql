, places AS (
    SELECT * FROM locations WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), missing AS (
    SELECT DISTINCT origin AS city, event_date AS date FROM shipments_upsert s
    WHERE NOT EXISTS (SELECT 1 FROM weather_severity w WHERE w.city = s.origin AND w.date = s.event_date)
), distances AS (
    SELECT m.city, m.date, b.city AS weather_city, w.weather_severity_score,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
                                      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
               AS distance_km
    FROM missing m JOIN places a ON a.city = m.city JOIN weather_severity w ON w.date = m.date
    JOIN places b ON b.city = w.city AND b.city <> m.city
), near AS (
    SELECT *, min(distance_km) OVER (PARTITION BY city, date) AS least_km FROM distances
), chosen AS (
    SELECT city, date, weather_city, weather_severity_score, distance_km FROM near WHERE distance_km <= least_km + 0.001
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY weather_city) = 1
    UNION ALL SELECT city, date, city, weather_severity_score, 0 FROM weather_severity
)
SELECT s.shipment_id, s.event_timestamp, s.truck_id, s.origin, s.destination, s.delay_minutes, c.weather_severity_score,
       s.route_difficulty_index,
       round(0.2::DOUBLE * c.weather_severity_score + 0.8::DOUBLE * s.route_difficulty_index, 2) AS delay_risk_score,
       c.weather_city, CAST(c.distance_km AS DOUBLE) AS distance_km
FROM shipments_upsert s JOIN chosen c ON c.city = s.origin AND c.date = s.event_date
