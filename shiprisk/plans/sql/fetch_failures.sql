SELECT fetch_id, city, fetched_at, status FROM weather_responses WHERE status IS DISTINCT FROM 200
