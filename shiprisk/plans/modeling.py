"""Model and approximate-summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.operators import models, sketches, truck_effects
from shiprisk.operators import shipments as ship_ops
from shiprisk.operators import validation as v
from shiprisk.operators.task_size import deal_by_key
from shiprisk.plans import inputs


def delay_linear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes added per level of weather severity and route difficulty (OLS)."""
    return models.linear_model(inputs.fact(spark, tables_dir))


def delayed_logistic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds of a significant delay from weather severity and route difficulty."""
    labels = v.risk_labels(inputs.fact(spark, tables_dir))
    return models.logistic_model(labels, label=F.col("is_delayed"))


def delay_model_holdout(spark: SparkSession, tables_dir: str, split: str = "2025-10-01 00:00:00") -> DataFrame:
    """Train the delay model before ``split`` and measure its errors after it."""
    return models.holdout_evaluation(inputs.fact(spark, tables_dir), split)


def truck_delay_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes that each truck adds to what its routes explain."""
    records = inputs.shipments_ingested(spark, tables_dir)
    landed = records.count()
    current = ship_ops.current_shipments(deal_by_key(records, landed, *ship_ops.RECORD_KEY))
    return truck_effects.truck_effects(current, landed=landed)


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate delay percentiles per directed route from a compact summary."""
    return sketches.approx_delay_quantiles(inputs.shipments_current(spark, tables_dir))


def approx_distinct_trucks_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct trucks and exact record counts per origin."""
    return sketches.approx_distinct_trucks_by_origin(inputs.shipments_current(spark, tables_dir))


def approx_route_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes carrying a large share of the records, in one bounded-memory pass."""
    return sketches.route_heavy_hitters(inputs.shipments_current(spark, tables_dir))
