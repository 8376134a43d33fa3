SELECT city,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN
           'https://api.open-meteo.com/v1/forecast?latitude=' || printf('%.4f', lat) || '&longitude=' || printf('%.4f', lon)
           || '&past_days=30&forecast_days=1&daily=precipitation_sum,wind_speed_10m_max,temperature_2m_max&timezone=Africa%2FCasablanca'
       END AS url
FROM locations
