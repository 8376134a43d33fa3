, spellings AS (
    SELECT lower(trim(city, ' ')) AS lk, min(city) AS only_city FROM locations GROUP BY 1 HAVING count(DISTINCT city) = 1
), cities AS (
    SELECT s.*,
           CASE WHEN s.origin IN (SELECT city FROM locations) THEN s.origin ELSE coalesce(a.only_city, s.origin) END AS o,
           CASE WHEN s.destination IN (SELECT city FROM locations) THEN s.destination
                ELSE coalesce(b.only_city, s.destination) END AS d,
           CASE WHEN regexp_full_match(trim(truck_id, ' '), '[Tt][Rr][Kk]-?[0-9]+')
                THEN 'TRK-' || regexp_extract(truck_id, '[0-9]+') ELSE truck_id END AS t
    FROM shipments_ingest s
    LEFT JOIN spellings a ON a.lk = lower(trim(s.origin, ' ')) LEFT JOIN spellings b ON b.lk = lower(trim(s.destination, ' '))
), turned AS (
    SELECT c.*, r.origin IS NULL AND q.origin IS NOT NULL AS turn, coalesce(r.route_difficulty_index, q.route_difficulty_index) AS lvl
    FROM cities c LEFT JOIN routes r ON r.origin = c.o AND r.destination = c.d
    LEFT JOIN routes q ON q.origin = c.d AND q.destination = c.o
), levels AS (
    SELECT *, CASE WHEN route_difficulty_index BETWEEN 1 AND 5 THEN route_difficulty_index
                   ELSE coalesce(lvl, route_difficulty_index) END AS x
    FROM turned
)
SELECT shipment_id, event_timestamp, event_date, t AS truck_id, CASE WHEN turn THEN d ELSE o END AS origin,
       CASE WHEN turn THEN o ELSE d END AS destination, x AS route_difficulty_index, delay_minutes, ingested_at,
       list_filter([CASE WHEN o IS DISTINCT FROM origin OR d IS DISTINCT FROM destination THEN 'city' END,
                    CASE WHEN x IS DISTINCT FROM route_difficulty_index THEN 'difficulty' END,
                    CASE WHEN turn THEN 'direction' END,
                    CASE WHEN t IS DISTINCT FROM truck_id THEN 'truck' END], lambda r: r IS NOT NULL) AS repairs
FROM levels
