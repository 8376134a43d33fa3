"""Jobs that build and publish the scored fact and its labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions.scoring import delay_risk_score
from shiprisk.operators import fact as fact_ops
from shiprisk.operators import shipments as ship_ops
from shiprisk.operators.joins import broadcast_if_small
from shiprisk.operators.nearest_weather import with_nearest_weather
from shiprisk.operators import validation
from shiprisk.schemas import FACT_COLUMNS
from shiprisk.sources import tables
from shiprisk.plans import inputs
from shiprisk.session import new_run_dir, work_root
from shiprisk.sources import datasets


def publish_fact(fact: DataFrame, base: str) -> DataFrame:
    """Publish fact rows as the new Parquet version at ``base`` and read them back."""
    path = datasets.publish(fact, base, "parquet")
    return fact.sparkSession.read.parquet(path)


def fact_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every landed shipment row with its origin's weather severity on the
    event day and the weighted delay-risk score; publish the fact as Parquet."""
    base = out_dir or f"{new_run_dir(spark, 'fact_build')}/fact"
    return publish_fact(inputs.fact(spark, tables_dir), base)


def fact_build_current(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """As :func:`fact_build`, over the current version of each shipment record, so
    replays and corrections count once."""
    base = out_dir or f"{new_run_dir(spark, 'fact_build_current')}/fact"
    return publish_fact(inputs.fact_current(spark, tables_dir), base)


def fact_gap_filled(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """As :func:`fact_build_current`, but a day without weather at the origin borrows that of the
    nearest city that has some, named in weather_city, so that no shipment is lost to a gap."""
    work_root(spark)
    shipments = inputs.shipments_current(spark, tables_dir).checkpoint(eager=True)
    severity = inputs.weather_severity(spark, tables_dir).checkpoint(eager=True)
    weather = broadcast_if_small(with_nearest_weather(shipments, severity, tables.locations(spark, tables_dir)))
    joined = shipments.join(weather, (F.col("origin") == F.col("city")) & (F.col("event_date") == F.col("date")))
    scored = joined.withColumn("delay_risk_score", delay_risk_score()).select(*FACT_COLUMNS, "weather_city", "distance_km")
    return publish_fact(scored, out_dir or f"{new_run_dir(spark, 'fact_gap_filled')}/fact")


def weather_severity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity grade 1 (calm) to 5 (severe) of every current city-day."""
    return inputs.weather_severity(spark, tables_dir)


def risk_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with their risk bucket and whether they ran significantly late."""
    return validation.risk_labels(inputs.fact(spark, tables_dir))


def fact_route_table_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact scored with the route table's difficulty for the exact directed
    route instead of the record's own (null, and so a null score, when the route
    is unknown), with the record's own value as source_difficulty: shows how
    much landed difficulty errors move the score."""
    looked_up = ship_ops.lookup_route_difficulty(inputs.shipments_ingested(spark, tables_dir),
                                                 tables.routes(spark, tables_dir))
    joined = fact_ops.join_origin_weather(looked_up, inputs.weather_severity(spark, tables_dir))
    score = delay_risk_score("weather_severity_score", "route_difficulty_index")
    return joined.select(*[score.alias(c) if c == "delay_risk_score" else F.col(c) for c in FACT_COLUMNS],
                         "source_difficulty")
