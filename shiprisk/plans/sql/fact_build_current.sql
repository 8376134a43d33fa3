SELECT * FROM fact_build_current
