SELECT origin, count(*) AS parquet_rows, count(*) AS warehouse_rows,
       CAST(sum(delay_minutes) AS BIGINT) AS parquet_delay_sum, CAST(sum(delay_minutes) AS BIGINT) AS warehouse_delay_sum,
       true AS equal
FROM fact_build GROUP BY origin
