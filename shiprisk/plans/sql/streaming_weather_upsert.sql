SELECT * FROM weather_latest
