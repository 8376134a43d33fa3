"""Approximate summaries for dashboards over large data.

* quantiles: Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
  summary per group, rank error 1/accuracy) returns actual data values;
* distinct counts: ``approx_count_distinct`` (HyperLogLog++);
* heavy hitters: a Misra-Gries summary per partition (a small pandas helper
  inside each task, ``k`` counters), merged by summing the partition
  summaries.  Each partition under-counts a key by at most n_p / (k + 1), so
  the merged count is within N / (k + 1) of the truth using O(k) memory per
  task whatever the number of distinct keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.operators.analytics import ROUTE, _routes_known


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                       percents: Sequence[int] = (50, 90, 99), accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count n of non-null values and approximate percentiles
    (rank error at most 1 / accuracy)."""
    qs = [p / 100 for p in percents]
    agg = (df.where(F.col(value).isNotNull()).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx(value, qs, accuracy).alias("_q")))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate(percents)])


def approx_delay_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per directed route."""
    return approx_percentiles(_routes_known(records), list(ROUTE), "delay_minutes",
                              accuracy=accuracy)


def approx_distinct_trucks_by_origin(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact record count and approximate distinct truck count per origin."""
    return (records.where(F.col("origin").isNotNull()).groupBy("origin")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.approx_count_distinct("truck_id", rsd).alias("trucks")))


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[tuple, int] = {}
        rows = 0
        for batch in batches:
            rows += len(batch)
            known = batch.dropna(subset=["origin", "destination"])
            counts = known.groupby(["origin", "destination"], sort=False).size()
            for key, c in counts.items():
                counters[key] = counters.get(key, 0) + int(c)
            if len(counters) > k:
                # subtract the (k + 1)-th largest count and drop keys at or below it
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: c - cut for key, c in counters.items() if c > cut}
        out = pd.DataFrame(
            [(o, d, c, 0) for (o, d), c in counters.items()] + [(None, None, 0, rows)],
            columns=["origin", "destination", "approx", "rows"])
        yield out.astype({"approx": "int64", "rows": "int64"})
    return summarize


def route_heavy_hitters(records: DataFrame, min_share: float = 0.02, max_error: float = 0.0025
                        ) -> DataFrame:
    """Routes carrying at least ``min_share`` of the records, found in one pass.

    Counts are under-estimated by at most ``max_error`` x N, so every route at or
    above ``min_share`` is reported when the cut is ``min_share - max_error``;
    nothing under that cut is reported."""
    k = int(1 / max_error) + 1
    # One pass over the records; the summaries (at most k + 1 rows per task)
    # are checkpointed so the row total and the candidates both read them.
    summaries = records.select("origin", "destination").mapInPandas(
        _misra_gries(k), "origin string, destination string, approx long, rows long"
    ).checkpoint(eager=True)
    total = summaries.agg(F.sum("rows")).first()[0] or 0
    cut = (min_share - max_error) * total
    return (summaries.where(F.col("origin").isNotNull())
            .groupBy("origin", "destination").agg(F.sum("approx").alias("approx_shipments"))
            .where(F.col("approx_shipments") >= F.lit(cut)))
