"""Operational analytics jobs over current shipment records and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiprisk.operators import analytics as a
from shiprisk.plans import inputs
from shiprisk.sources import tables


def route_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, mean and worst delay and share delayed of every directed route."""
    return a.route_delay_summary(inputs.shipments_current(spark, tables_dir))


def route_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile delay of every directed route."""
    return a.route_delay_percentiles(inputs.shipments_current(spark, tables_dir))


def top_delayed_trucks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty trucks with the highest mean delay among trucks with 30+ shipments."""
    return a.top_delayed_trucks(inputs.shipments_current(spark, tables_dir))


def busiest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten directed routes with the most records and their share of all records."""
    return a.busiest_routes(inputs.shipments_current(spark, tables_dir))


def severity_difficulty_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delay by severity and difficulty with subtotals and the grand total."""
    return a.severity_difficulty_cube(inputs.fact(spark, tables_dir))


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded delays in five-minute bins."""
    return a.delay_histogram(inputs.shipments_current(spark, tables_dir))


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume, on-time and delayed shares, mean delay and mean score."""
    return a.monthly_kpis(inputs.fact_current(spark, tables_dir))


def origin_daily_rolling_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean delay per origin with its trailing seven-day mean."""
    return a.origin_daily_rolling_delay(inputs.fact_current(spark, tables_dir))


def origin_difficulty_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per origin by route difficulty level."""
    return a.origin_difficulty_pivot(inputs.shipments_current(spark, tables_dir))


def route_direction_asymmetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delay in both directions of city pairs served both ways."""
    return a.route_direction_asymmetry(inputs.shipments_current(spark, tables_dir))


def delay_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, mean delay and share delayed by ISO weekday."""
    return a.delay_by_weekday(inputs.fact_current(spark, tables_dir))


def on_time_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of exactly on-time shipments by hour of departure."""
    return a.on_time_rate_by_hour(inputs.shipments_current(spark, tables_dir))


def truck_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments and accumulated delay per truck per day."""
    return a.truck_daily_load(inputs.shipments_current(spark, tables_dir))


def delay_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments more than three standard deviations from their route's mean delay."""
    return a.delay_anomalies(inputs.shipments_current(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that landed more than a day after the event."""
    return a.late_arrivals(tables.shipments(spark, tables_dir))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delay and share delayed at each distinct risk score."""
    return a.score_calibration(inputs.fact(spark, tables_dir))


def severe_weather_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin, departures in severe weather and their delay against calm ones."""
    return a.severe_weather_exposure(inputs.fact(spark, tables_dir))


def route_weather_interaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay by route difficulty and weather severity together, per origin."""
    return a.route_weather_interaction(inputs.fact(spark, tables_dir))
