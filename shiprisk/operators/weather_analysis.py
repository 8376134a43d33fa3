"""Analyses of the weather data: revisions, forecast error, coverage gaps,
severe-weather streaks, monthly summaries and call quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.time import month_start
from shiprisk.operators.weather import DAILY_METRICS, MALFORMED_VERDICTS

SEVERE = 4


def weather_revisions(daily: DataFrame) -> DataFrame:
    """City-days seen in two or more fetches, with the spread of each measurement."""
    ranges = {name: F.max(name) - F.min(name) for name in ("precipitation_mm", "max_wind_kmh", "max_temp_c")}
    out = (daily.groupBy("city", "date")
           .agg(F.count_distinct("fetch_id").alias("versions"),
                ranges["precipitation_mm"].alias("precip_range"),
                ranges["max_wind_kmh"].alias("wind_range"),
                ranges["max_temp_c"].alias("temp_range"))
           .where(F.col("versions") >= 2))
    return out.withColumn("revised", (F.col("precip_range") > 0) | (F.col("wind_range") > 0)
                          | (F.col("temp_range") > 0))


def forecast_vs_observed(daily: DataFrame, latest: DataFrame) -> DataFrame:
    """Per city, error of same-day forecasts against the value later reported."""
    fc = daily.where(F.col("date") == F.col("fetched_at").cast("date")).select(
        "city", "date", F.col("precipitation_mm").alias("f_p"), F.col("max_wind_kmh").alias("f_w"),
        F.col("max_temp_c").alias("f_t"))
    ob = latest.where(F.col("fetched_at").cast("date") > F.col("date")).select(
        "city", "date", F.col("precipitation_mm").alias("o_p"), F.col("max_wind_kmh").alias("o_w"),
        F.col("max_temp_c").alias("o_t"))
    pairs = fc.join(ob, ["city", "date"])
    return (pairs.groupBy("city")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(F.abs(F.col("f_p") - F.col("o_p"))).alias("mae_precip"),
                 F.avg(F.abs(F.col("f_w") - F.col("o_w"))).alias("mae_wind"),
                 F.avg(F.abs(F.col("f_t") - F.col("o_t"))).alias("mae_temp"),
                 F.avg(F.col("f_t") - F.col("o_t")).alias("bias_temp")))


def _runs(days: DataFrame, key: str, date_col: str = "date") -> DataFrame:
    """Maximal runs of consecutive dates per ``key`` (gaps and islands): dates minus
    their rank are constant within a run.  The window runs per key over at most one
    row per date."""
    w = Window.partitionBy(key).orderBy(date_col)
    grouped = days.withColumn("_grp", F.date_sub(F.col(date_col), F.row_number().over(w)))
    return (grouped.groupBy(key, "_grp")
            .agg(F.min(date_col).alias("run_start"), F.max(date_col).alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("run_days"))
            .drop("_grp"))


def coverage_gaps(locations: DataFrame, latest: DataFrame, start: dt.date | str,
                  end: dt.date | str) -> DataFrame:
    """Runs of dates from ``start`` to ``end`` with no weather, per location city.

    The calendar is generated per city with ``sequence`` (a generator, no join
    with a date table), and covered days are removed with an anti join."""
    cal = locations.select("city", F.explode(F.sequence(F.lit(start).cast("date"),
                                                        F.lit(end).cast("date"))).alias("date"))
    covered = latest.select("city", "date").distinct()
    missing = cal.join(covered, ["city", "date"], "left_anti")
    return _runs(missing, "city").select(
        "city", F.col("run_start").alias("gap_start"), F.col("run_end").alias("gap_end"),
        F.col("run_days").alias("days"))


def severe_weather_streaks(severity: DataFrame, min_level: int = SEVERE) -> DataFrame:
    """Longest run of consecutive severe days per city (ties: the earliest)."""
    severe = severity.where(F.col("weather_severity_score") >= min_level).select("city", "date").distinct()
    runs = _runs(severe, "city")
    best = runs.groupBy("city").agg(F.max_by(F.struct("run_days", "run_start", "run_end"),
                                             F.struct(F.col("run_days"), -F.unix_date("run_start"))).alias("b"))
    cities = severity.select("city").distinct()
    return (cities.join(best, "city", "left")
            .select("city", F.coalesce(F.col("b.run_days"), F.lit(0)).alias("streak_days"),
                    F.col("b.run_start").alias("streak_start"), F.col("b.run_end").alias("streak_end")))


def city_weather_monthly(severity_with_temp: DataFrame) -> DataFrame:
    """Per city and month: days, rain total, peak wind, mean top temperature and
    severe days."""
    return (severity_with_temp.groupBy("city", month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("precipitation_mm").alias("total_precip_mm"),
                 F.max("max_wind_kmh").alias("max_wind_kmh"), F.avg("max_temp_c").alias("avg_max_temp_c"),
                 F.count(F.when(F.col("weather_severity_score") >= SEVERE, F.lit(1))).alias("severe_days")))


def weather_quality_report(classified: DataFrame) -> DataFrame:
    """Per city: how calls fared and how many measurements of good answers were empty."""
    v = F.col("verdict")
    nulls = None
    for field, _ in DAILY_METRICS:
        arr = F.slice(F.col(f"_{field}"), 1, F.greatest(F.col("n_days"), F.lit(1)))
        cnt = F.when(v == "ok", F.size(F.filter(arr, lambda x: x.isNull()))).otherwise(F.lit(0))
        nulls = cnt if nulls is None else nulls + cnt
    return (classified.groupBy("city")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count(F.when(v == "ok", F.lit(1))).alias("ok"),
                 F.count(F.when(v == "failed_status", F.lit(1))).alias("failed_status"),
                 F.count(F.when(v == "no_days", F.lit(1))).alias("no_days"),
                 F.count(F.when(v.isin(*MALFORMED_VERDICTS), F.lit(1))).alias("malformed"),
                 F.sum(nulls).cast("long").alias("null_values"),
                 F.sum("n_days").cast("long").alias("days_yielded")))
