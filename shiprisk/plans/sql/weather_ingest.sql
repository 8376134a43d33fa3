SELECT * FROM weather_ingest
