"""Data-quality jobs: duplicates, id collisions, rule violations, join coverage
and weather call quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shiprisk.operators import quality as q
from shiprisk.operators import shipments as ship_ops
from shiprisk.operators import weather as weather_ops
from shiprisk.operators import weather_analysis as wa
from shiprisk.plans import inputs
from shiprisk.sources import tables


def duplicate_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that landed more than once with identical content."""
    return q.duplicate_shipments(tables.shipments(spark, tables_dir))


def shipment_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment ids shared by more than one record."""
    return q.shipment_id_collisions(inputs.shipments_current(spark, tables_dir))


def shipment_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows breaking each validity rule."""
    return q.shipment_quality_report(tables.shipments(spark, tables_dir),
                                     tables.locations(spark, tables_dir),
                                     tables.routes(spark, tables_dir))


def join_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day, how many records find origin weather."""
    return q.join_coverage_daily(inputs.shipments_ingested(spark, tables_dir),
                                 inputs.weather_current(spark, tables_dir))


def unmatched_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the fact drops, with the reason."""
    return q.unmatched_shipments(inputs.shipments_ingested(spark, tables_dir),
                                 inputs.weather_current(spark, tables_dir))


def difficulty_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, records whose difficulty disagrees with the route table."""
    looked_up = ship_ops.lookup_route_difficulty(inputs.shipments_ingested(spark, tables_dir),
                                                 tables.routes(spark, tables_dir))
    return q.difficulty_mismatches(looked_up)


def weather_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, how weather calls fared and how many measurements were empty."""
    return wa.weather_quality_report(
        weather_ops.classify_responses(tables.weather_responses(spark, tables_dir)))


def weather_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much a city-day's values change between overlapping fetches."""
    return wa.weather_revisions(inputs.weather_daily(spark, tables_dir))


def forecast_vs_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of same-day forecasts against later reported values, per city."""
    return wa.forecast_vs_observed(inputs.weather_daily(spark, tables_dir),
                                   inputs.weather_current(spark, tables_dir))


def weather_coverage_gaps(spark: SparkSession, tables_dir: str,
                          start: dt.date | str = "2025-01-01",
                          end: dt.date | str = "2025-12-31") -> DataFrame:
    """Runs of days without any weather for each fetched city."""
    return wa.coverage_gaps(tables.locations(spark, tables_dir),
                            inputs.weather_current(spark, tables_dir), start, end)


def severe_weather_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive severe-weather days per city."""
    return wa.severe_weather_streaks(inputs.weather_severity(spark, tables_dir))


def city_weather_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly weather summary per city."""
    return wa.city_weather_monthly(weather_ops.with_severity(inputs.weather_current(spark, tables_dir)))


def late_arrival_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: the records that reach the fact (exact origin weather that
    day), how many of them landed after the end of that day -- too late for a
    daily run of that date -- and their share."""
    return q.late_arrival_impact(inputs.shipments_ingested(spark, tables_dir),
                                 inputs.weather_current(spark, tables_dir))
