"""Jobs that plan: which weather calls to make up for, and which route difficulties to review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiprisk.operators import planning
from shiprisk.plans import inputs
from shiprisk.sources import tables


def weather_backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest weather calls that bring back the shipments now lost to missing weather."""
    missing = planning.missing_days(inputs.shipments_current(spark, tables_dir), inputs.weather_current(spark, tables_dir),
                                    tables.locations(spark, tables_dir))
    return planning.fewest_calls(missing)


def route_difficulty_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's hand-set difficulty next to the level that fits its actual delays best."""
    return planning.review_difficulty(tables.routes(spark, tables_dir), inputs.shipments_current(spark, tables_dir))
