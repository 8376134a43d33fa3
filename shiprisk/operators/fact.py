"""The scored fact: shipments joined to their origin's weather on the event day.

Severity is computed per city-day *before* the join (the weather side is tiny
compared with shipments), then each shipment picks up its origin's severity
by an exact equi-join on (origin = city, event_date = date).  Shipments without
weather, or with a null origin or date, drop out of the inner join; duplicate
weather rows would multiply shipments, which is why the weather side is the
one-row-per-city-day ``latest_weather`` output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.scoring import ROUTE_WEIGHT, WEATHER_WEIGHT, delay_risk_score
from shiprisk.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from shiprisk.schemas import FACT_COLUMNS


def join_origin_weather(shipments: DataFrame, severity: DataFrame, how: str = "inner",
                        broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach ``weather_severity_score`` of the origin city on the event day.

    The weather side has one row per city-day, a size that grows with the
    number of cities but not with shipments.  It is landed and counted, and
    broadcast when it has at most ``broadcast_rows`` rows, so the shipments
    are never shuffled by a hot (hub city, day) key.  Beyond that bound (or
    with ``broadcast_rows=None``) the join is left to a sort-merge join whose
    skewed partitions AQE splits at runtime.
    """
    w = severity.select(F.col("city").alias("_w_city"), F.col("date").alias("_w_date"),
                        "weather_severity_score")
    if broadcast_rows is not None:
        w = broadcast_if_small(w, broadcast_rows)
    cond = (shipments["origin"] == w["_w_city"]) & (shipments["event_date"] == w["_w_date"])
    return shipments.join(w, cond, how).drop("_w_city", "_w_date")


def score_fact(joined: DataFrame, weather_weight: float = WEATHER_WEIGHT,
               route_weight: float = ROUTE_WEIGHT) -> DataFrame:
    """Add the delay-risk score and keep the nine fact columns in order."""
    return (joined.withColumn("delay_risk_score",
                              delay_risk_score("weather_severity_score", "route_difficulty_index",
                                               weather_weight, route_weight))
            .select(*FACT_COLUMNS))


def build_fact(shipments: DataFrame, severity: DataFrame, weather_weight: float = WEATHER_WEIGHT,
               route_weight: float = ROUTE_WEIGHT) -> DataFrame:
    """Scored fact rows from normalised shipments and city-day severity."""
    return score_fact(join_origin_weather(shipments, severity), weather_weight, route_weight)
