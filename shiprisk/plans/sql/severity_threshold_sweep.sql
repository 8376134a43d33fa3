, sc AS (SELECT * FROM (VALUES (0.5), (0.75), (1.0), (1.25), (1.5)) t(scale)),
sv AS (
    SELECT w.city, w.date, sc.scale,
           CASE WHEN precipitation_mm > 20 * scale OR max_wind_kmh > 60 * scale THEN 5
                WHEN precipitation_mm > 10 * scale OR max_wind_kmh > 40 * scale THEN 4
                WHEN precipitation_mm > 5 * scale OR max_wind_kmh > 25 * scale THEN 3
                WHEN precipitation_mm > 0 * scale OR max_wind_kmh > 15 * scale THEN 2 ELSE 1 END AS sev
    FROM weather_latest w, sc
), p AS (
    SELECT sv.scale, sv.sev::DOUBLE AS x, s.delay_minutes::DOUBLE AS y
    FROM shipments_ingest s JOIN sv ON s.origin = sv.city AND s.event_date = sv.date
), c AS (
    SELECT scale::DOUBLE AS scale,
           CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
                THEN round_even(regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) * 1000, 0) / 1000 END AS correlation
    FROM p GROUP BY scale
)
SELECT scale, correlation, CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, scale) AS INTEGER) AS rank FROM c
