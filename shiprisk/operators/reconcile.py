"""Reconciliation of two copies of the fact, per origin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.operators.shipments import RECORD_KEY
from shiprisk.operators.task_size import deal_by_key


def reconcile_by_origin(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per origin: rows and delay sums on each side, and whether both sides hold
    the same multiset of rows.

    Rows are tagged +1 (left) and -1 (right), unioned and summed per distinct
    row, so equality is exact and needs one grouped aggregation, not a join of
    rows; nulls group together.  ``columns`` include the record key."""
    tagged = (left.select(*columns, F.lit(1).alias("_side"))
              .unionByName(right.select(*columns, F.lit(-1).alias("_side"))))
    dealt = deal_by_key(tagged, left.count() + right.count(), *RECORD_KEY)
    per_row = dealt.groupBy(*columns).agg(
        F.sum(F.when(F.col("_side") == 1, F.lit(1)).otherwise(F.lit(0))).alias("_l"),
        F.sum(F.when(F.col("_side") == -1, F.lit(1)).otherwise(F.lit(0))).alias("_r"))
    d = F.col("delay_minutes")
    return (per_row.groupBy("origin")
            .agg(F.sum("_l").cast("long").alias("parquet_rows"),
                 F.sum("_r").cast("long").alias("warehouse_rows"),
                 F.sum(F.when(F.col("_l") > 0, d * F.col("_l"))).cast("long").alias("parquet_delay_sum"),
                 F.sum(F.when(F.col("_r") > 0, d * F.col("_r"))).cast("long").alias("warehouse_delay_sum"),
                 F.bool_and(F.col("_l") == F.col("_r")).alias("equal")))
