"""Publishing jobs: the warehouse load and its checks, the day-partitioned fact,
upserts of landed batches and the validation report from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk import schemas
from shiprisk.functions.scoring import delay_risk_score
from shiprisk.operators import fact as fact_ops
from shiprisk.operators import reconcile
from shiprisk.operators import shipments as ship_ops
from shiprisk.operators import validation
from shiprisk.operators.task_size import deal_by_key
from shiprisk.plans import inputs
from shiprisk.session import new_run_dir
from shiprisk.sources import datasets
from shiprisk.sources.warehouse import PENDING, LakeWarehouse

FACT_TABLE = schemas.FACT_TABLE


def _default_warehouse(spark: SparkSession, run_dir: str):
    return LakeWarehouse(spark, f"{run_dir}/warehouse")


def load_warehouse(spark: SparkSession, fact_parquet: str, warehouse) -> DataFrame:
    """Read the published fact Parquet and replace the warehouse table with it."""
    fact = spark.read.schema(schemas.FACT).parquet(fact_parquet)
    warehouse.replace(FACT_TABLE, fact)
    return warehouse.read(FACT_TABLE)


def _build_and_load(spark: SparkSession, tables_dir: str, warehouse=None):
    run = new_run_dir(spark, "warehouse")
    wh = warehouse or _default_warehouse(spark, run)
    fact_path = datasets.publish(inputs.fact(spark, tables_dir), f"{run}/fact")
    loaded = load_warehouse(spark, fact_path, wh)
    return fact_path, wh, loaded


def warehouse_load(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Publish the fact Parquet data to the warehouse table fact_weather_logistics,
    replacing its previous contents; returns the table read back."""
    return _build_and_load(spark, tables_dir, warehouse)[2]


def warehouse_partitioned_read(spark: SparkSession, tables_dir: str, warehouse=None,
                               column: str = "delay_minutes", lower: int = 0, upper: int = 120,
                               num_partitions: int = 8) -> DataFrame:
    """Read the warehouse fact table back in parallel ranges of a numeric column."""
    _, wh, _ = _build_and_load(spark, tables_dir, warehouse)
    return wh.read_partitioned(FACT_TABLE, column, lower, upper, num_partitions)


def warehouse_reconciliation(spark: SparkSession, tables_dir: str, warehouse=None,
                             fail_on_difference: bool = True) -> DataFrame:
    """Compare the warehouse table with the Parquet fact per origin after a load;
    fails the run when any origin differs."""
    fact_path, wh, loaded = _build_and_load(spark, tables_dir, warehouse)
    parquet = spark.read.schema(schemas.FACT).parquet(fact_path)
    result = reconcile.reconcile_by_origin(parquet, loaded, schemas.FACT_COLUMNS).checkpoint(eager=True)
    if fail_on_difference and not result.where(~F.col("equal")).isEmpty():
        raise RuntimeError("warehouse table differs from the Parquet fact")
    return result


def feature_validation_report(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Bucket statistics, feature correlations and the trend fit, read from the
    published warehouse table."""
    _, wh, _ = _build_and_load(spark, tables_dir, warehouse)
    return validation.validation_report(wh.read(FACT_TABLE))


FACT_WITH_DAY = T.StructType(schemas.FACT.fields + [T.StructField("event_day", T.DateType())])


def fact_partitioned_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the scored fact as Parquet partitioned by event_day (the date of
    event_timestamp), one folder per day, replacing the previous output."""
    base = out_dir or f"{new_run_dir(spark, 'fact_partitioned')}/fact"
    fact = inputs.fact(spark, tables_dir).withColumn("event_day", F.col("event_timestamp").cast("date"))
    # cluster rows by day so each task writes few day folders; rebalance lets
    # AQE split a hot day over several tasks
    path = datasets.publish(fact.hint("rebalance", "event_day"), base, partition_by=["event_day"])
    return spark.read.schema(FACT_WITH_DAY).parquet(path)


# what the version rule needs besides the fact columns
HIDDEN_VERSION_COLUMNS = ("ingested_at", "event_date")


def scored_batch(records: DataFrame, severity: DataFrame) -> DataFrame:
    """Current versions within a landed batch, scored; the version columns are kept
    as hidden bookkeeping so later merges follow the version rule.  A newest version
    without weather stays as a hidden row, so an older one doesn't take its place."""
    current = ship_ops.current_shipments(records)
    joined = fact_ops.join_origin_weather(current, severity, "left")
    scored = joined.withColumn("delay_risk_score",
                               delay_risk_score("weather_severity_score", "route_difficulty_index"))
    hidden = [F.col(c).alias(f"_v_{c}") for c in HIDDEN_VERSION_COLUMNS]
    # the event day is a function of the record key, so all versions of a
    # record live in the same day of the day-partitioned warehouse table
    day = F.col("event_timestamp").cast("date").alias("_event_day")
    return scored.select(*schemas.FACT_COLUMNS, *hidden, day,
                         F.col("weather_severity_score").isNull().alias(PENDING))


def hidden_version_order():
    return [F.col(f"_v_{c}" if c in HIDDEN_VERSION_COLUMNS else c).desc_nulls_last()
            for c in ("ingested_at",) + ship_ops.VERSION_TIE_BREAK]


def warehouse_upsert(spark: SparkSession, tables_dir: str, warehouse=None,
                     days_per_merge: int | None = None) -> DataFrame:
    """Merge the records landed on each pending calendar day into the warehouse fact
    by (shipment_id, event_timestamp) instead of reloading the whole table.

    Pending landing days are merged ``days_per_merge`` at a time (all at once by
    default, the catch-up mode; a daily run has one).  The version rule (latest
    ingested_at, then the tie-break columns) does not depend on the order of
    application, so merging several day batches in one pass gives the same
    table as merging them one by one, and replaying a batch changes nothing."""
    run = new_run_dir(spark, "warehouse_upsert")
    wh = warehouse or _default_warehouse(spark, run)
    landed = inputs.shipments_ingested(spark, tables_dir).withColumn(
        "_landing_day", F.col("ingested_at").cast("date"))
    severity = inputs.weather_severity(spark, tables_dir).checkpoint(eager=True)
    # one row per landing day: bounded by the calendar
    rows = {r[0]: r[1] for r in landed.groupBy("_landing_day").count().orderBy("_landing_day").collect()}
    days = list(rows)
    size = days_per_merge or max(len(days), 1)
    for i in range(0, len(days), size):
        step = days[i:i + size]
        known = [d for d in step if d is not None]
        cond = F.col("_landing_day").isin(known) if known else F.lit(False)
        if None in step:
            cond = cond | F.col("_landing_day").isNull()
        records = deal_by_key(landed.where(cond).drop("_landing_day"), sum(rows[d] for d in step), *ship_ops.RECORD_KEY)
        batch = scored_batch(records, severity)
        if isinstance(wh, LakeWarehouse):
            wh.merge(FACT_TABLE, batch, list(ship_ops.RECORD_KEY), hidden_version_order(),
                     day_col="_event_day", loaded_day=F.col("event_timestamp").cast("date"), one_per_key=True)
        else:
            wh.merge(FACT_TABLE, batch, list(ship_ops.RECORD_KEY), hidden_version_order())
    return wh.read(FACT_TABLE)
