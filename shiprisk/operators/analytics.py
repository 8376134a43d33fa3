"""Operational analytics over shipment records and the scored fact.

All are grouped aggregations with map-side partial aggregation.  Where a
result needs a second level (percentiles, rolling means, streaks) the data is
first reduced to one row per group and value, so windows only ever run over
pre-aggregated rows whose number is bounded by distinct values, not by rows:
a hub origin or a hot route never lands all its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.time import iso_weekday, month_start
from shiprisk.operators.joins import broadcast_if_small
from shiprisk.session import work_root

DELAYED = 15
ROUTE = ("origin", "destination")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _routes_known(df: DataFrame) -> DataFrame:
    return df.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())


def route_delay_summary(records: DataFrame) -> DataFrame:
    """Per directed route: shipments, delayed_shipments (> 15 min), avg_delay,
    max_delay and delayed_percentage."""
    delayed = _count_if(F.col("delay_minutes") > DELAYED)
    return (_routes_known(records).groupBy(*ROUTE)
            .agg(F.count(F.lit(1)).alias("shipments"), delayed.alias("delayed_shipments"),
                 F.avg("delay_minutes").alias("avg_delay"), F.max("delay_minutes").alias("max_delay"),
                 (F.lit(100.0) * delayed / F.count(F.lit(1))).alias("delayed_percentage")))


def nearest_rank_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                             percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest v with at least p% of the
    non-null values <= v, compared in integers (100 x cum >= p x n).

    Values are first counted per (keys, value), so the running-sum window
    works on distinct values only.
    """
    counted = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
               .agg(F.count(F.lit(1)).alias("_c")))
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    ranked = (counted.withColumn("_cum", F.sum("_c").over(w_run))
              .withColumn("_n", F.sum("_c").over(w_all)))
    aggs = [F.first("_n").alias("n")]
    for p in percents:
        aggs.append(F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(f"p{p}"))
    return ranked.groupBy(*keys).agg(*aggs)


def route_delay_percentiles(records: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile delay per directed route."""
    return nearest_rank_percentiles(_routes_known(records), list(ROUTE), "delay_minutes")


def top_delayed_trucks(records: DataFrame, min_shipments: int = 30, top: int = 20) -> DataFrame:
    """The ``top`` trucks by mean delay among trucks with at least ``min_shipments``
    non-null delays, ranked, ties by truck_id.  The global order is a
    take-ordered (per-partition top-k, then a merge), never a full sort."""
    stats = (records.where(F.col("truck_id").isNotNull() & F.col("delay_minutes").isNotNull())
             .groupBy("truck_id")
             .agg(F.count(F.lit(1)).alias("shipments"), F.avg("delay_minutes").alias("avg_delay"))
             .where(F.col("shipments") >= min_shipments))
    best = stats.orderBy(F.col("avg_delay").desc(), F.col("truck_id").asc()).limit(top)
    w = Window.orderBy(F.col("avg_delay").desc(), F.col("truck_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "truck_id", "shipments",
                       "avg_delay")


def busiest_routes(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` routes by record count with their share of all records.

    Records are counted once, those of unknown routes too; the landed counts
    give both the top rows and the total.  The total is appended to the top
    rows, so the final window spans ``top + 1`` rows only."""
    work_root(records.sparkSession)
    counts = records.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("shipments")).checkpoint(eager=True)
    best = _routes_known(counts).orderBy(F.col("shipments").desc(), "origin", "destination").limit(top)
    total = counts.agg(F.sum("shipments").alias("_total"))
    both = (best.withColumn("_total", F.lit(None).cast("long"))
            .unionByName(total.select(F.lit(None).cast("string").alias("origin"),
                                      F.lit(None).cast("string").alias("destination"),
                                      F.lit(None).cast("long").alias("shipments"), "_total")))
    w_all = Window.partitionBy()
    w_rank = Window.orderBy(F.col("shipments").desc(), "origin", "destination")
    withtotal = both.withColumn("_all", F.max("_total").over(w_all)).where(F.col("shipments").isNotNull())
    return withtotal.select(F.row_number().over(w_rank).cast("int").alias("rank"), "origin",
                            "destination", "shipments",
                            (F.lit(100.0) * F.col("shipments") / F.col("_all")).alias("share_pct"))


def severity_difficulty_cube(fact: DataFrame) -> DataFrame:
    """Mean delay for every (severity, difficulty), each subtotal and the total.

    Rows are summed up per pair first, so only these few sums are multiplied."""
    pairs = fact.groupBy("weather_severity_score", "route_difficulty_index").agg(
        F.count(F.lit(1)).alias("n"), F.count("delay_minutes").alias("known"), F.sum("delay_minutes").alias("minutes"))
    return (pairs.cube("weather_severity_score", "route_difficulty_index")
            .agg(F.grouping("weather_severity_score").cast("boolean").alias("all_severity"),
                 F.grouping("route_difficulty_index").cast("boolean").alias("all_difficulty"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("shipments"),
                 F.try_divide(F.sum("minutes"), F.sum("known")).alias("avg_delay"))
            .select("weather_severity_score", "route_difficulty_index", "all_severity",
                    "all_difficulty", "shipments", "avg_delay"))


def delay_histogram(records: DataFrame, width: int = 5) -> DataFrame:
    """Rows per ``width``-minute bin of delay (floor, also for negative delays)."""
    b = (F.floor(F.col("delay_minutes") / F.lit(width)) * F.lit(width)).cast("int")
    return (records.where(F.col("delay_minutes").isNotNull())
            .groupBy(b.alias("bin_start")).agg(F.count(F.lit(1)).alias("n")))


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Monthly volume, on-time and delayed shares, mean delay and mean score."""
    d = F.col("delay_minutes")
    with_delay = F.count(d)
    return (fact.groupBy(month_start("event_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.when(with_delay > 0, F.lit(100.0) * _count_if(d == 0) / with_delay).alias("on_time_pct"),
                 F.when(with_delay > 0, F.lit(100.0) * _count_if(d > DELAYED) / with_delay).alias("delayed_pct"),
                 F.avg(d).alias("avg_delay"), F.avg("delay_risk_score").alias("avg_risk_score")))


def origin_daily_rolling_delay(fact: DataFrame, days: int = 7) -> DataFrame:
    """Daily mean delay per origin and the mean over the trailing ``days`` calendar days."""
    daily = (fact.where(F.col("event_timestamp").isNotNull())
             .groupBy("origin", F.col("event_timestamp").cast("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("shipments"), F.sum("delay_minutes").alias("_sum"),
                  F.count("delay_minutes").alias("_cnt")))
    day_no = F.unix_date("day")
    w = Window.partitionBy("origin").orderBy(day_no).rangeBetween(-(days - 1), 0)
    rolled = (daily.withColumn("_rsum", F.sum("_sum").over(w))
              .withColumn("_rcnt", F.sum("_cnt").over(w)))
    return rolled.select("origin", "day", "shipments",
                         F.when(F.col("_cnt") > 0, F.col("_sum") / F.col("_cnt")).alias("avg_delay"),
                         F.when(F.col("_rcnt") > 0, F.col("_rsum") / F.col("_rcnt"))
                         .alias("rolling_7d_avg_delay"))


def origin_difficulty_pivot(records: DataFrame, levels: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Records per origin by difficulty level, one column per level, plus other and total.

    Conditional counts in a single aggregation (no pivot pre-pass)."""
    diff = F.col("route_difficulty_index")
    cols = [F.count(F.when(diff == lvl, F.lit(1))).alias(f"d{lvl}") for lvl in levels]
    other = F.count(F.when(diff.isNull() | ~diff.isin(*levels), F.lit(1))).alias("other")
    return (records.where(F.col("origin").isNotNull()).groupBy("origin")
            .agg(*cols, other, F.count(F.lit(1)).alias("total")))


def route_direction_asymmetry(records: DataFrame) -> DataFrame:
    """Mean delay both ways for city pairs served in both directions (city_a < city_b)."""
    stats = (_routes_known(records).where(F.col("delay_minutes").isNotNull())
             .groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n"), F.avg("delay_minutes").alias("avg")))
    ab = stats.where(F.col("origin") < F.col("destination")).select(
        F.col("origin").alias("city_a"), F.col("destination").alias("city_b"),
        F.col("n").alias("n_ab"), F.col("avg").alias("avg_ab"))
    ba = stats.where(F.col("origin") > F.col("destination")).select(
        F.col("destination").alias("city_a"), F.col("origin").alias("city_b"),
        F.col("n").alias("n_ba"), F.col("avg").alias("avg_ba"))
    return (ab.join(ba, ["city_a", "city_b"], "inner")
            .select("city_a", "city_b", "n_ab", "avg_ab", "n_ba", "avg_ba",
                    (F.col("avg_ab") - F.col("avg_ba")).alias("diff")))


def delay_by_weekday(fact: DataFrame) -> DataFrame:
    """Volume, mean delay and share delayed by ISO weekday of departure."""
    return (fact.where(F.col("event_timestamp").isNotNull())
            .groupBy(iso_weekday("event_timestamp").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("shipments"), F.avg("delay_minutes").alias("avg_delay"),
                 (F.lit(100.0) * _count_if(F.col("delay_minutes") > DELAYED) / F.count(F.lit(1)))
                 .alias("delayed_pct")))


def on_time_rate_by_hour(records: DataFrame) -> DataFrame:
    """Share of shipments exactly on time by hour of departure."""
    on_time = _count_if(F.col("delay_minutes") == 0)
    return (records.where(F.col("event_timestamp").isNotNull() & F.col("delay_minutes").isNotNull())
            .groupBy(F.hour("event_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("shipments"), on_time.alias("on_time"),
                 (F.lit(100.0) * on_time / F.count(F.lit(1))).alias("on_time_pct")))


def truck_daily_load(records: DataFrame) -> DataFrame:
    """Shipments and summed delay per truck and day."""
    return (records.where(F.col("truck_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .groupBy("truck_id", F.col("event_timestamp").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.sum("delay_minutes").cast("long").alias("total_delay_minutes")))


def delay_anomalies(records: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose delay is more than ``threshold`` population standard deviations
    from their route's mean.

    Route statistics are aggregated first (partial aggregation, one row per
    route) and joined back; the statistics are landed, counted and broadcast
    when small, so the records are not shuffled by a possibly hot route key."""
    base = _routes_known(records).where(F.col("delay_minutes").isNotNull())
    stats = broadcast_if_small(
        base.groupBy(*ROUTE).agg(F.avg("delay_minutes").alias("route_mean"),
                                 F.stddev_pop("delay_minutes").alias("route_std")))
    z = (F.col("delay_minutes") - F.col("route_mean")) / F.col("route_std")
    return (base.join(stats, list(ROUTE))
            .where((F.col("route_std") > 0)
                   & (F.abs(F.col("delay_minutes") - F.col("route_mean")) > F.lit(threshold) * F.col("route_std")))
            .select("shipment_id", "event_timestamp", "origin", "destination", "delay_minutes",
                    "route_mean", "route_std", z.alias("z")))


def late_arrivals(records: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Records that landed more than ``max_lag_hours`` after the event, with the lag
    in hours (exact to the microsecond, zone-free)."""
    micros = F.expr("timestampdiff(MICROSECOND, event_timestamp, ingested_at)")
    return (records.where(F.col("event_timestamp").isNotNull()
                          & (micros > F.lit(int(max_lag_hours * 3_600_000_000))))
            .select("shipment_id", "event_timestamp", "ingested_at", "origin",
                    (micros / F.lit(3_600_000_000.0)).alias("lag_hours")))


def score_calibration(fact: DataFrame) -> DataFrame:
    """Per distinct risk score: rows, mean delay and share significantly delayed
    (a null delay counts as not delayed) -- the calibration curve of the score."""
    return (fact.where(F.col("delay_risk_score").isNotNull()).groupBy("delay_risk_score")
            .agg(F.count(F.lit(1)).alias("shipments"), F.avg("delay_minutes").alias("avg_delay"),
                 (F.lit(100.0) * _count_if(F.col("delay_minutes") > DELAYED) / F.count(F.lit(1)))
                 .alias("delayed_pct")))


def severe_weather_exposure(fact: DataFrame, min_level: int = 4) -> DataFrame:
    """Per origin: rows, rows departing in severe weather (severity >= min_level),
    their share, and mean delay of severe and of calmer departures."""
    severe = F.col("weather_severity_score") >= min_level
    n_severe = _count_if(severe)
    return (fact.groupBy("origin")
            .agg(F.count(F.lit(1)).alias("shipments"), n_severe.alias("severe_shipments"),
                 (F.lit(100.0) * n_severe / F.count(F.lit(1))).alias("severe_pct"),
                 F.avg(F.when(severe, F.col("delay_minutes"))).alias("avg_delay_severe"),
                 F.avg(F.when(~severe, F.col("delay_minutes"))).alias("avg_delay_calm")))


def route_weather_interaction(fact: DataFrame) -> DataFrame:
    """Per origin, route difficulty and weather severity: rows, mean delay and
    share significantly delayed, to see whether bad weather hurts hard routes
    more.  Rows without a difficulty are left out."""
    delayed = _count_if(F.col("delay_minutes") > DELAYED)
    return (fact.where(F.col("route_difficulty_index").isNotNull())
            .groupBy("origin", "route_difficulty_index", "weather_severity_score")
            .agg(F.count(F.lit(1)).alias("shipments"), F.avg("delay_minutes").alias("avg_delay"),
                 (F.lit(100.0) * delayed / F.count(F.lit(1))).alias("delayed_pct")))
