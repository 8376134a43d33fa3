"""Repair landed shipment records, each repair building on the ones before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.operators.joins import broadcast_if_small

TRUCK = r"(?i)^\x20*TRK-?([0-9]+)\x20*\z"
LEVELS = (1, 5)  # difficulties that a route may have


def comparable(city: str | Column) -> Column:
    """A city name without spaces at its ends and in lower case; accents count."""
    return F.lower(F.trim(city))


def with_known_city(records: DataFrame, column: str, cities: DataFrame, spellings: DataFrame) -> DataFrame:
    """Replace a city that is unknown by the only known one that compares equal to it."""
    found = records.join(cities.withColumnRenamed("city", "_known"), F.col(column) == F.col("_known"), "left").join(
        spellings.toDF("_like", "_only"), comparable(column) == F.col("_like"), "left")
    fixed = F.when(F.col("_known").isNull(), F.coalesce("_only", column)).otherwise(F.col(column))
    return found.withColumn(column, fixed).drop("_known", "_like", "_only")


def repair_shipments(records: DataFrame, locations: DataFrame, routes: DataFrame) -> DataFrame:
    """Repair what can be repaired without doubt, and list in ``repairs`` what changed.

    * ``city``: an unknown origin or destination becomes the known city that it
      equals but for case and outer spaces, if there is exactly one;
    * ``truck``: other spellings of ``TRK-<number>`` become this one;
    * ``direction``: origin and destination are exchanged if only the way back is a route;
    * ``difficulty``: one that is missing or outside 1 to 5 is taken from the route.

    Rows stay as many as they are.  Nulls stay null, but for the difficulty.
    Repairing repaired records changes nothing.  The known cities and routes are
    broadcast if they are few enough, so that a hub's records stay where they are.
    """
    cities = broadcast_if_small(locations.select("city").distinct())
    spellings = broadcast_if_small(cities.groupBy(comparable("city").alias("like")).agg(
        F.min("city").alias("only"), F.count("*").alias("n")).where("n = 1").select("like", "only"))
    pairs = broadcast_if_small(routes.groupBy("origin", "destination").agg(F.min("route_difficulty_index").alias("level")))
    columns = records.columns
    before = {c: F.col(c).alias(f"_old_{c}") for c in ("origin", "destination", "truck_id", "route_difficulty_index")}
    df = records.select("*", *before.values())
    for column in ("origin", "destination"):
        df = with_known_city(df, column, cities, spellings)
    changed = lambda c: ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    df = df.withColumn("_city", changed("origin") | changed("destination"))

    digits = F.regexp_extract("truck_id", TRUCK, 1)
    df = df.withColumn("truck_id", F.when(digits != "", F.concat(F.lit("TRK-"), digits)).otherwise(F.col("truck_id")))

    df = df.join(pairs.toDF("_o", "_d", "_level"), (F.col("origin") == F.col("_o")) & (F.col("destination") == F.col("_d")), "left")
    df = df.join(pairs.toDF("_back_o", "_back_d", "_back_level"),
                 (F.col("origin") == F.col("_back_d")) & (F.col("destination") == F.col("_back_o")), "left")
    turned = F.col("_o").isNull() & F.col("_back_o").isNotNull()
    df = df.withColumns({"_turned": turned, "origin": F.when(turned, F.col("destination")).otherwise(F.col("origin")),
                         "destination": F.when(turned, F.col("origin")).otherwise(F.col("destination"))})

    level = F.col("route_difficulty_index")
    right = F.coalesce(level.between(*LEVELS), F.lit(False))
    df = df.withColumn("route_difficulty_index", F.when(right, level).otherwise(F.coalesce("_level", "_back_level", level)))
    made = {"city": F.col("_city"), "difficulty": changed("route_difficulty_index"), "direction": F.col("_turned"),
            "truck": changed("truck_id")}
    repairs = F.array_compact(F.array(*[F.when(did, F.lit(name)) for name, did in made.items()]))
    return df.select(*columns, repairs.alias("repairs"))
