"""Jobs that score shipments and routes with forecasts instead of the weather that came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiprisk.functions.scoring import delay_risk_score
from shiprisk.operators import forecasts
from shiprisk.plans import inputs
from shiprisk.plans.scoring import publish_fact
from shiprisk.schemas import FACT_COLUMNS
from shiprisk.session import new_run_dir
from shiprisk.sources import tables


def fact_at_departure(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score each current shipment record with the forecast known when it departed, as a
    prediction would; answers that arrive later never change a score.

    Adds the forecast used and its age in hours to the fact columns."""
    periods = forecasts.forecast_periods(inputs.forecast_daily(spark, tables_dir))
    joined = forecasts.forecast_at_departure(inputs.shipments_current(spark, tables_dir), periods)
    scored = joined.withColumn("delay_risk_score", delay_risk_score()).select(*FACT_COLUMNS, "forecast_id", "lead_hours")
    return publish_fact(scored, out_dir or f"{new_run_dir(spark, 'fact_at_departure')}/fact")


def next_day_route_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted delay risk of every route for each date, from the forecasts known the evening before."""
    return forecasts.route_risk(tables.routes(spark, tables_dir),
                                forecasts.evening_forecasts(inputs.forecast_daily(spark, tables_dir)))
