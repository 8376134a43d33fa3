"""Data-quality reports over landed shipments and the join to weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.operators.joins import broadcast_if_small
from shiprisk.operators.shipments import RECORD_KEY, RULES, rule_flags
from shiprisk.operators.task_size import deal_by_key

CONTENT_COLUMNS = ("shipment_id", "event_timestamp", "event_date", "truck_id", "origin",
                   "destination", "route_difficulty_index", "delay_minutes")


def duplicate_shipments(raw: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column but ingested_at (nulls equal)."""
    return (deal_by_key(raw, raw.count(), *RECORD_KEY).groupBy(*CONTENT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("copies") >= 2))


def shipment_id_collisions(records: DataFrame) -> DataFrame:
    """Shipment ids used by two or more records, with their sorted distinct trucks
    and origins (sets bounded by distinct values, not by rows)."""
    return (records.groupBy("shipment_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.array_sort(F.collect_set("truck_id")).alias("trucks"),
                 F.array_sort(F.collect_set("origin")).alias("origins"))
            .where(F.col("records") >= 2))


def shipment_quality_report(raw: DataFrame, locations: DataFrame, routes: DataFrame) -> DataFrame:
    """Rows breaking each validity rule (all rules always listed) plus 'any'."""
    flagged = rule_flags(raw, locations, routes)
    any_rule = None
    aggs = []
    for r in RULES:
        c = F.col(f"rule_{r}")
        any_rule = c if any_rule is None else (any_rule | c)
        aggs.append(F.count(F.when(c, F.lit(1))).alias(r))
    aggs.append(F.count(F.when(any_rule, F.lit(1))).alias("any"))
    aggs.append(F.count(F.lit(1)).alias("_total"))
    one = flagged.agg(*aggs)
    names = list(RULES) + ["any"]
    long = one.select(F.col("_total"), F.inline(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in names])))
    return long.select("rule", "violations",
                       F.when(F.col("_total") > 0, F.lit(100.0) * F.col("violations") / F.col("_total"))
                       .alias("pct"))


def coverage_flags(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``_matched`` to each record: exact origin/date weather exists."""
    # at most one row per city-day: a size-checked broadcast, so the records are
    # never shuffled by a hot origin
    days = broadcast_if_small(weather.select(F.col("city").alias("_wc"), F.col("date").alias("_wd"))
                              .distinct().withColumn("_matched", F.lit(True)))
    return (records
            .join(days, (F.col("origin") == F.col("_wc")) & (F.col("event_date") == F.col("_wd")), "left")
            .withColumn("_matched", F.coalesce("_matched", F.lit(False))).drop("_wc", "_wd"))


def join_coverage_daily(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Per event date: records, records that find origin weather, and the share."""
    flagged = coverage_flags(records.where(F.col("event_date").isNotNull()), weather)
    matched = F.count(F.when(F.col("_matched"), F.lit(1)))
    return (flagged.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("shipments"), matched.alias("matched"),
                 (F.lit(100.0) * matched / F.count(F.lit(1))).alias("match_pct")))


def unmatched_shipments(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Records the fact drops, with the first reason: null_origin, null_date,
    unknown_city or no_weather_that_day."""
    weather = weather.select("city", "date").checkpoint(eager=True)  # read for the days and for the cities
    cities = broadcast_if_small(weather.select(F.col("city").alias("_kc")).distinct())
    flagged = coverage_flags(records, weather).where(~F.col("_matched")) \
        .join(cities, F.col("origin") == F.col("_kc"), "left")
    reason = (F.when(F.col("origin").isNull(), F.lit("null_origin"))
              .when(F.col("event_date").isNull(), F.lit("null_date"))
              .when(F.col("_kc").isNull(), F.lit("unknown_city"))
              .otherwise(F.lit("no_weather_that_day")))
    return flagged.select(*records.columns, reason.alias("reason"))


def difficulty_mismatches(looked_up: DataFrame) -> DataFrame:
    """Per found route: records, records without their own difficulty, and records
    whose own difficulty disagrees with the route table."""
    src, ref = F.col("source_difficulty"), F.col("route_difficulty_index")
    return (looked_up.where(ref.isNotNull())
            .groupBy("origin", "destination", "route_difficulty_index")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.count(F.when(src.isNull(), F.lit(1))).alias("missing"),
                 F.count(F.when(src.isNotNull() & (src != ref), F.lit(1))).alias("mismatched"))
            .select("origin", "destination", "route_difficulty_index", "shipments", "missing",
                    "mismatched"))


def late_arrival_impact(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Per event date: fact_rows (records with exact origin weather that day),
    missed_by_daily_run (those landing at or after the end of the event date)
    and missed_pct."""
    flagged = coverage_flags(records.where(F.col("event_date").isNotNull()), weather).where(F.col("_matched"))
    day_end = F.date_add(F.col("event_date"), 1).cast("timestamp_ntz")
    missed = F.count(F.when(F.col("ingested_at") >= day_end, F.lit(1)))
    return (flagged.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("fact_rows"), missed.alias("missed_by_daily_run"),
                 (F.lit(100.0) * missed / F.count(F.lit(1))).alias("missed_pct")))
