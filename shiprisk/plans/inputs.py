"""The shared inputs every job starts from, derived from the raw tables.

Each function is lazy: it only declares the plan, so Catalyst prunes columns
and pushes filters into the Parquet scans of whatever the caller finally uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiprisk.operators import fact as fact_ops
from shiprisk.operators import shipments as ship_ops
from shiprisk.operators import weather as weather_ops
from shiprisk.sources import tables


def shipments_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Landed records normalised: whole-second event time and its date."""
    return ship_ops.normalize_shipments(tables.shipments(spark, root))


def shipments_current(spark: SparkSession, root: str) -> DataFrame:
    """One current version per (shipment_id, event_timestamp) record."""
    return ship_ops.current_shipments(shipments_ingested(spark, root))


def weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Flattened daily rows of every usable weather response."""
    return weather_ops.weather_ingest(tables.weather_responses(spark, root))


def forecast_daily(spark: SparkSession, root: str) -> DataFrame:
    """Flattened daily rows of every usable forecast; ``fetch_id`` is the forecast's id."""
    return weather_ops.weather_ingest(tables.weather_forecasts(spark, root).withColumnRenamed("forecast_id", "fetch_id"))


def weather_current(spark: SparkSession, root: str) -> DataFrame:
    """One current weather row per (city, date)."""
    return weather_ops.latest_weather(weather_daily(spark, root))


def weather_severity(spark: SparkSession, root: str) -> DataFrame:
    """Severity 1..5 per city-day of the current weather."""
    return weather_ops.severity_daily(weather_current(spark, root))


def fact(spark: SparkSession, root: str) -> DataFrame:
    """Scored fact over every landed shipment row (repeats kept)."""
    return fact_ops.build_fact(shipments_ingested(spark, root), weather_severity(spark, root))


def fact_current(spark: SparkSession, root: str) -> DataFrame:
    """Scored fact over the current version of each record."""
    return fact_ops.build_fact(shipments_current(spark, root), weather_severity(spark, root))
