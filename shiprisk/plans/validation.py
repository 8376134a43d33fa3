"""Jobs that check how well the risk score tracks actual delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions.time import month_start
from shiprisk.operators import validation as v
from shiprisk.plans import inputs


def bucket_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean delay and share delayed per risk bucket."""
    return v.bucket_stats(v.risk_labels(inputs.fact(spark, tables_dir)))


def bucket_stats_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-bucket statistics per origin city."""
    return v.bucket_stats(v.risk_labels(inputs.fact(spark, tables_dir)), by=["origin"])


def bucket_stats_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-bucket statistics per calendar month of the event."""
    return v.bucket_stats(v.risk_labels(inputs.fact(spark, tables_dir)),
                          by=[month_start("event_timestamp").alias("month")])


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of score, severity and difficulty with delay, ranked."""
    return v.feature_correlations(inputs.fact(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation matrix of delay, score, severity and difficulty."""
    return v.correlation_matrix(inputs.fact(spark, tables_dir))


def trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of delay on risk score."""
    return v.trend_fit(inputs.fact(spark, tables_dir))


def trend_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% confidence band of the trend line at every possible score."""
    return v.trend_band(inputs.fact(spark, tables_dir))


def scatter_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (score, delay) point of the scatter plot."""
    return v.scatter_density(inputs.fact(spark, tables_dir))


def weight_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather/route weightings in steps of 0.1 ranked by correlation with delay."""
    return v.weight_sweep(inputs.fact(spark, tables_dir), steps=10)


def weight_optimization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best weather/route weighting in steps of 0.01, with the 20/80 baseline."""
    return v.weight_optimization(inputs.fact(spark, tables_dir), steps=100)


def severity_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, mean delay and share delayed at each weather severity level."""
    fact = inputs.fact(spark, tables_dir)
    return (fact.groupBy("weather_severity_score")
            .agg(F.count(F.lit(1)).alias("shipments"), F.avg("delay_minutes").alias("avg_delay"),
                 (F.lit(100.0) * F.count(F.when(F.col("delay_minutes") > 15, 1))
                  / F.count(F.lit(1))).alias("delayed_percentage")))


def trend_band_bootstrap(spark: SparkSession, tables_dir: str, n_boot: int = 1000, seed: int = 0) -> DataFrame:
    """Bootstrap (resampling) confidence band of the trend line at every possible score."""
    return v.trend_band_bootstrap(inputs.fact(spark, tables_dir), n_boot=n_boot, seed=seed)


def severity_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of delay with severity under scaled rain and wind thresholds."""
    return v.severity_threshold_sweep(inputs.shipments_ingested(spark, tables_dir),
                                      inputs.weather_current(spark, tables_dir))


def risk_bucket_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two score cuts whose buckets separate delays best, next to the cuts in use."""
    return v.risk_bucket_cuts(inputs.fact(spark, tables_dir))
