, s AS (
    SELECT DISTINCT city, date FROM weather_severity WHERE weather_severity_score >= 4
), g AS (
    SELECT city, date, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS grp FROM s
), runs AS (
    SELECT city, min(date) AS st, max(date) AS en, CAST(count(*) AS INTEGER) AS len FROM g GROUP BY city, grp
), best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY len DESC, st) AS rn FROM runs) WHERE rn = 1
)
SELECT c.city, COALESCE(b.len, 0) AS streak_days, b.st AS streak_start, b.en AS streak_end
FROM (SELECT DISTINCT city FROM weather_severity) c LEFT JOIN best b ON b.city = c.city
