"""Declared schemas of the raw tables and of the published fact.

Reading with these schemas instead of inferring types keeps shipment ids such
as ``00123456`` or ``12e45678`` as text and keeps event times zone-free.
"""

from pyspark.sql import types as T

LOCATIONS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

ROUTES = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("route_difficulty_index", T.IntegerType()),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

WEATHER_FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()), *WEATHER_RESPONSES.fields[1:],
])

SHIPMENTS = T.StructType([
    T.StructField("shipment_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("truck_id", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("route_difficulty_index", T.IntegerType()),
    T.StructField("delay_minutes", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

SHIPMENT_COLUMNS = [f.name for f in SHIPMENTS.fields]

# Bronze weather as landed in CSV: one row per city and day.
WEATHER_BRONZE = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("max_wind_kmh", T.DoubleType()),
    T.StructField("max_temp_c", T.DoubleType()),
])

WEATHER_BRONZE_COLUMNS = [f.name for f in WEATHER_BRONZE.fields]

FACT = T.StructType([
    T.StructField("shipment_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("truck_id", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("delay_minutes", T.IntegerType()),
    T.StructField("weather_severity_score", T.IntegerType()),
    T.StructField("route_difficulty_index", T.IntegerType()),
    T.StructField("delay_risk_score", T.DoubleType()),
])

FACT_COLUMNS = [f.name for f in FACT.fields]

# Name of the warehouse table the fact is published to.
FACT_TABLE = "fact_weather_logistics"
