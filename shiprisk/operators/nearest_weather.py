"""Borrow the weather of the nearest city for days on which a city has none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.session import new_run_dir

RADIUS_KM = 6371.0
TOLERANCE_KM = 0.001  # cities that are farther by no more count as equally near
# Side of the cubes in each search; the last one is longer than the diameter of the sphere.
CUBES_KM = (100.0, 500.0, 2500.0, 13000.0)


def placed(locations: DataFrame) -> DataFrame:
    """Cities with valid coordinates, and where they stand in a space with the earth's centre at 0."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return locations.where("lat between -90 and 90 and lon between -180 and 180").select(
        "city", "lat", "lon", (RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"), (RADIUS_KM * F.sin(lat)).alias("z"))


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    a, b, c, d = (F.radians(v) for v in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return 2 * RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_with_weather(missing: DataFrame, severity: DataFrame, locations: DataFrame) -> DataFrame:
    """For each ``city, date`` without weather, the nearest other city that has some that day.

    Space is cut into cubes, and a city only looks at those around its own.  If the
    nearest city found there is less than the side of a cube away, none outside
    can be nearer, and the search is over; the others go on with larger cubes.
    Equally near cities are taken by name.  Gives ``city, date, weather_city,
    distance_km, weather_severity_score``; cities without valid coordinates, and
    days without any weather, are left out.
    """
    spark = missing.sparkSession
    folder = new_run_dir(spark, "nearest-weather")
    at = placed(locations)
    missing.join(at, "city").write.parquet(f"{folder}/open-0")
    severity.join(at, "city").select(F.col("city").alias("weather_city"), "date", "weather_severity_score",
                                     *[F.col(c).alias(f"_{c}") for c in ("lat", "lon", "x", "y", "z")]) \
        .write.parquet(f"{folder}/lenders")
    left, lenders = spark.read.parquet(f"{folder}/open-0"), spark.read.parquet(f"{folder}/lenders")
    found = None
    for step, side in enumerate(CUBES_KM, 1):
        own = {f"cube_{c}": F.floor(F.col(f"_{c}") / side) for c in "xyz"}
        around = left
        for c in "xyz":
            cube = F.floor(F.col(c) / side)
            around = around.select("*", F.explode(F.array(cube - 1, cube, cube + 1)).alias(f"cube_{c}"))
        distance = great_circle_km("lat", "lon", "_lat", "_lon")
        near = around.join(lenders.withColumns(own), ["date", *own]).where("city != weather_city").withColumn("distance_km", distance)
        least = F.min("distance_km").over(Window.partitionBy("city", "date"))
        (near.withColumn("_least", least).where(F.col("distance_km") <= F.col("_least") + TOLERANCE_KM)
         .groupBy("city", "date").agg(F.min(F.struct("weather_city", "distance_km", "weather_severity_score")).alias("best"),
                                      F.min("distance_km").alias("_least"))
         # a straight line is shorter than the way around the sphere
         .where(2 * RADIUS_KM * F.sin(F.col("_least") / (2 * RADIUS_KM)) + 2 * TOLERANCE_KM < side)
         .select("city", "date", "best.*").write.parquet(f"{folder}/found-{step}"))
        settled = spark.read.parquet(f"{folder}/found-{step}")
        found = settled if found is None else found.union(settled)
        left.join(settled, ["city", "date"], "left_anti").write.parquet(f"{folder}/open-{step}")
        left = spark.read.parquet(f"{folder}/open-{step}")
        if left.isEmpty():
            break
    return found


def with_nearest_weather(shipments: DataFrame, severity: DataFrame, locations: DataFrame) -> DataFrame:
    """City-days that shipments leave from, each with its own weather or that of the nearest city."""
    own = severity.select("city", "date", F.col("city").alias("weather_city"), F.lit(0.0).alias("distance_km"),
                          "weather_severity_score")
    days = shipments.select(F.col("origin").alias("city"), F.col("event_date").alias("date")).where(
        "city is not null and date is not null").distinct()
    missing = days.join(severity, ["city", "date"], "left_anti")
    return own.unionByName(nearest_with_weather(missing, severity.select("city", "date", "weather_severity_score"), locations))
