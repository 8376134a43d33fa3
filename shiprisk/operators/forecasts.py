"""Forecasts as they were known at a moment: at a shipment's departure, or the evening before a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.scoring import delay_risk_score, risk_bucket
from shiprisk.operators.joins import broadcast_if_small
from shiprisk.operators.weather import latest_weather, with_severity


def forecast_periods(daily: DataFrame) -> DataFrame:
    """The time during which each forecast was the newest one of its city and date.

    ``daily`` has flattened forecasts.  A period runs from ``known_from`` until
    ``known_until`` (exclusive, null for the last one), so at any moment exactly
    one forecast of a city-day is in force once there is one.  Of forecasts that
    arrived together, the larger id counts, and the first entry of a date that
    one of them lists twice; the others get an empty period.
    """
    order = Window.partitionBy("city", "date").orderBy("fetched_at", "fetch_id", F.desc("day_index"))
    until = F.lead("fetched_at").over(order)
    periods = with_severity(daily.where("date is not null")).select(
        "city", "date", F.col("fetched_at").alias("known_from"), until.alias("known_until"),
        F.col("fetch_id").alias("forecast_id"), "weather_severity_score")
    return periods.where("known_until is null or known_from < known_until")


def forecast_at_departure(shipments: DataFrame, periods: DataFrame) -> DataFrame:
    """Shipments with the forecast that was in force for their origin and date when they left.

    Adds ``weather_severity_score``, ``forecast_id`` and ``lead_hours``, the age of
    the forecast.  Periods do not overlap, so each shipment meets one at most;
    those without any are dropped.  The periods are broadcast if they are few
    enough; else the join is sorted, and a hub's rows are split over tasks."""
    p = broadcast_if_small(periods.withColumnsRenamed({"city": "_city", "date": "_date"}))
    departed = F.col("event_timestamp")
    in_force = (F.col("known_from") <= departed) & (F.col("known_until").isNull() | (departed < F.col("known_until")))
    age = F.expr("timestampdiff(MICROSECOND, known_from, event_timestamp)") / F.lit(3.6e9)
    return (shipments.join(p, (F.col("origin") == F.col("_city")) & (F.col("event_date") == F.col("_date")) & in_force)
            .withColumn("lead_hours", age).drop("_city", "_date", "known_from", "known_until"))


def evening_forecasts(daily: DataFrame) -> DataFrame:
    """The forecast of each city and date that was newest when the date began."""
    before = daily.where(F.col("fetched_at") < F.col("date").cast("timestamp_ntz"))
    return with_severity(latest_weather(before)).select("city", "date", F.col("fetch_id").alias("forecast_id"),
                                                        "weather_severity_score")


def route_risk(routes: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Risk of every route on every date for which its origin has a forecast."""
    r = broadcast_if_small(routes)
    return (forecasts.join(r, F.col("city") == F.col("origin"))
            .withColumn("delay_risk_score", delay_risk_score())
            .select("origin", "destination", "date", "forecast_id", "weather_severity_score", "route_difficulty_index",
                    "delay_risk_score", risk_bucket().alias("risk_bucket")))
