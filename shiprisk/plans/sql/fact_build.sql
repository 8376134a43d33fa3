SELECT * FROM fact_build
