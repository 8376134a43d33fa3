SELECT city, date, precipitation_mm, max_wind_kmh, weather_severity_score FROM weather_severity
