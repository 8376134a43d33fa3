, n AS (
    SELECT v.*, CASE WHEN verdict = 'ok' THEN json_array_length(t) ELSE 0 END AS n_days,
           CASE WHEN verdict = 'ok' THEN
               (SELECT count(*) FROM range(CAST(json_array_length(t) AS BIGINT)) g(i)
                WHERE json_type(a_p, '$[' || i || ']') = 'NULL' OR json_extract(a_p, '$[' || i || ']') IS NULL)
             + (SELECT count(*) FROM range(CAST(json_array_length(t) AS BIGINT)) g(i)
                WHERE json_type(a_w, '$[' || i || ']') = 'NULL' OR json_extract(a_w, '$[' || i || ']') IS NULL)
             + (SELECT count(*) FROM range(CAST(json_array_length(t) AS BIGINT)) g(i)
                WHERE json_type(a_t, '$[' || i || ']') = 'NULL' OR json_extract(a_t, '$[' || i || ']') IS NULL)
           ELSE 0 END AS nulls
    FROM response_verdicts v
)
SELECT city, count(*) AS responses, count(CASE WHEN verdict = 'ok' THEN 1 END) AS ok,
       count(CASE WHEN verdict = 'failed_status' THEN 1 END) AS failed_status,
       count(CASE WHEN verdict = 'no_days' THEN 1 END) AS no_days,
       count(CASE WHEN verdict IN ('not_json', 'missing_metric', 'short_metric') THEN 1 END) AS malformed,
       CAST(sum(nulls) AS BIGINT) AS null_values, CAST(sum(n_days) AS BIGINT) AS days_yielded
FROM n GROUP BY city
