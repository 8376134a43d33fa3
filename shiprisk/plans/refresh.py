"""Scheduled maintenance: the daily refresh and the incremental fact refresh.

Both keep their state in versioned datasets and append-only logs under one
folder, so a stopped run restarted with the same folder resumes where it
stopped and a rerun never publishes a partial table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk import schemas
from shiprisk.functions.scoring import delay_risk_score
from shiprisk.operators import fact as fact_ops
from shiprisk.operators import shipments as ship_ops
from shiprisk.operators import weather as weather_ops
from shiprisk.plans.ingest import FORECAST_ENDPOINT, answer_store, fetch_once, land_weather
from shiprisk.session import new_run_dir
from shiprisk.sources import csv, datasets, tables
from shiprisk.sources.day_tables import DayPartitionedTable
from shiprisk.sources.warehouse import LakeWarehouse
from shiprisk.sources.weather_service import Transport, http_transport


def _log_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_{name}"


def _logged(spark: SparkSession, root: str, name: str) -> set[str]:
    try:
        return {r[0] for r in spark.read.text(_log_path(root, name)).collect()}
    except AnalysisException:
        return set()


def _append_log(spark: SparkSession, root: str, name: str, *values: str) -> None:
    """Append entries to an append-only log in one small write."""
    datasets.append_lines(spark, _log_path(root, name), values)


def run_step(spark: SparkSession, root: str, name: str, step: Callable[[], None],
             retries: int = 1) -> None:
    """Run ``step`` unless the step log under ``root`` shows it finished; retry a
    failure ``retries`` times, then record completion."""
    if name in _logged(spark, root, "steps"):
        return
    retry(step, retries)
    _append_log(spark, root, "steps", name)


def retry(step: Callable[[], None], retries: int = 1) -> None:
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise


def shipments_of_window(spark: SparkSession, tables_dir: str, day: dt.date, days: int = 30) -> DataFrame:
    """Records of the trailing window that had landed when the day was over."""
    end = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    landed = ship_ops.raw_event_window(tables.shipments(spark, tables_dir).where(F.col("ingested_at") < end), day, days)
    return ship_ops.trailing_window(ship_ops.normalize_shipments(landed), day, days)


def daily_run(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None, as_of: dt.date | str = "2025-06-30",
              out_dir: str | None = None, warehouse=None, transport: Transport = http_transport,
              calls_per_write: int = 10_000) -> DataFrame:
    """The whole scheduled run of a day, from the calls to the weather service to the warehouse table.

    ``requests`` (``city, url``) are by default one for every location.  The answers
    of the run replace the bronze weather if they yield any rows; older answers
    never fill in.  The records of the trailing window are scored with it and
    replace the warehouse table.

    Each step starts when the one before it has succeeded, and is tried twice.
    Calls are made once for a day and ``out_dir``: a step that is tried again, or a
    run after a stop, goes on with the answers that are stored.  Failed calls are
    listed under ``weather/failures``."""
    root = (out_dir or new_run_dir(spark, "daily_run")).rstrip("/")
    wh = warehouse or LakeWarehouse(spark, f"{root}/warehouse")
    day = dt.date.fromisoformat(str(as_of))
    if requests is None:
        requests = weather_ops.weather_request_urls(tables.locations(spark, tables_dir), FORECAST_ENDPOINT)
    bronze, fact = f"{root}/weather/bronze", f"{root}/days/{day}/fact"

    def fetch_step():
        fetch_once(requests, f"{root}/days/{day}/answers", transport, calls_per_write=calls_per_write)

    def weather_step():
        answers = answer_store(spark, f"{root}/days/{day}/answers").rows()
        classified = weather_ops.classify_responses(answers).checkpoint(eager=True)
        datasets.publish(weather_ops.fetch_failures(classified), f"{root}/weather/failures")
        datasets.publish(weather_ops.quarantined_responses(classified), f"{root}/weather/quarantine")
        weather = weather_ops.latest_weather(weather_ops.flatten_daily(classified))
        csv.csv_sink_if_nonempty(weather, bronze, schemas.WEATHER_BRONZE_COLUMNS)

    def fact_step():
        known = datasets.current_path(spark, bronze) is not None
        weather = csv.csv_scan_current(spark, bronze, schemas.WEATHER_BRONZE) if known \
            else spark.createDataFrame([], schemas.WEATHER_BRONZE)
        datasets.publish(fact_ops.build_fact(shipments_of_window(spark, tables_dir, day), weather_ops.severity_daily(weather)), fact)

    def warehouse_step():
        wh.replace(schemas.FACT_TABLE, datasets.read_current(spark, fact, schema=schemas.FACT))

    for step in (fetch_step, weather_step, fact_step, warehouse_step):
        retry(step)
    return wh.read(schemas.FACT_TABLE)


def daily_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date | str = "2025-06-30",
                  out_dir: str | None = None, warehouse=None) -> DataFrame:
    """Daily entry point: ingest weather, build the scored fact for the trailing
    31-day window ending at ``as_of`` and replace the warehouse table.

    Steps run in order, each only after the previous one succeeded, each retried
    once.  Every output is a new version of a dataset in a folder of the day under
    ``out_dir``.  A step that finished is skipped when the day is run again with
    the same folder, unless more records or responses have landed for it.
    """
    root = (out_dir or new_run_dir(spark, "daily_refresh")).rstrip("/")
    wh = warehouse or LakeWarehouse(spark, f"{root}/warehouse")
    day = dt.date.fromisoformat(str(as_of))
    end = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")

    def landed_before_end(table: DataFrame, column: str) -> str:
        newest = table.where(F.col(column) < end).agg(F.count("*"), F.max(column)).first()
        return f"{newest[0]}@{newest[1]}"

    # steps count as done for the same day over the same inputs only
    key = " ".join([day.isoformat(), landed_before_end(tables.shipments(spark, tables_dir), "ingested_at"),
                    landed_before_end(tables.weather_responses(spark, tables_dir), "fetched_at")])
    own = f"{root}/days/{day.isoformat()}"

    def weather_step():
        responses = tables.weather_responses(spark, tables_dir).where(F.col("fetched_at") < end)
        daily = land_weather(responses, f"{own}/weather")
        datasets.publish(weather_ops.latest_weather(daily), f"{own}/weather_latest")

    def shipments_step():
        datasets.publish(shipments_of_window(spark, tables_dir, day), f"{own}/shipments")

    def fact_step():
        # only the window's dates can match a shipment of the window
        latest = ship_ops.trailing_window(datasets.read_current(spark, f"{own}/weather_latest"),
                                          day, 30, date_col="date")
        shipments = datasets.read_current(spark, f"{own}/shipments", schema=schemas.SHIPMENTS)
        fact = fact_ops.build_fact(shipments, weather_ops.severity_daily(latest))
        datasets.publish(fact, f"{own}/fact")

    def warehouse_step():
        wh.replace(schemas.FACT_TABLE, datasets.read_current(spark, f"{own}/fact", schema=schemas.FACT))

    for name, step in (("weather", weather_step), ("shipments", shipments_step), ("fact", fact_step)):
        run_step(spark, root, f"{name} {key}", step)
    # another day may have been loaded since, so the load is never skipped
    retry(warehouse_step)
    return wh.read(schemas.FACT_TABLE)


class DayPartitionedFact(DayPartitionedTable):
    """The fact stored per event day (see :class:`DayPartitionedTable`)."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, schemas.FACT)

    def rewrite_days(self, rows: DataFrame, days: list, day_col: str = "event_day") -> None:
        super().rewrite_days(rows, days, day_col)

    def read(self, days=None) -> DataFrame:
        out = super().read(days)
        return out if out is not None else self.spark.createDataFrame([], schemas.FACT)


def _landing_days(spark: SparkSession, tables_dir: str) -> list[dt.date]:
    ship = tables.shipments(spark, tables_dir).select(F.col("ingested_at").cast("date").alias("d"))
    resp = tables.weather_responses(spark, tables_dir).select(F.col("fetched_at").cast("date").alias("d"))
    return [r[0] for r in ship.unionByName(resp).where(F.col("d").isNotNull()).distinct()
            .orderBy("d").collect()]


def record_day() -> Column:
    """Day of a record's event time.  It is part of the record's key, so it never
    changes between versions, as the event date may."""
    return F.col("event_timestamp").cast("date")


class IncrementalState:
    """State of the incremental refresh, each part stored per day:

    * ``shipments`` -- the current version of every record, by the day of its event
      time, which all versions of a record share;
    * ``weather``   -- the current row of every city-day, by date;
    * ``fact``      -- the scored fact, by the day of its event time.

    A step reads and rewrites only the days its landings touch, so its cost
    follows the size of the landings, not the history."""

    def __init__(self, spark: SparkSession, root: str):
        self.shipments = DayPartitionedTable(spark, f"{root}/shipments_current", schemas.SHIPMENTS)
        self.weather = DayPartitionedTable(spark, f"{root}/weather_current")
        self.fact = DayPartitionedFact(spark, f"{root}/fact")


def _day_filter(column: str, days: list) -> Column:
    known = [d for d in days if d is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    if None in days:
        cond = cond | F.col(column).isNull()
    return cond


def refresh_landings(spark: SparkSession, tables_dir: str, state: IncrementalState,
                     landings: list[dt.date]) -> None:
    """Apply the records and weather responses that landed on the given days.

    Touched days are those of the landed records and of the stored ones whose event
    date the landed responses cover.  The stored current shipments and current
    weather of those days are merged with the landings (version rules that do
    not depend on order), and the fact of those days is recomputed from the
    merged state; other days are left as stored.  A daily run passes one
    landing day; a catch-up run passes all pending days at once."""
    if not landings:
        return
    start = F.lit(min(landings)).cast("timestamp_ntz")
    end = F.lit(max(landings) + dt.timedelta(days=1)).cast("timestamp_ntz")
    in_batch = F.col("_landing").isin(list(landings))
    raw_ship = tables.shipments(spark, tables_dir)
    raw_resp = tables.weather_responses(spark, tables_dir)
    batch_ship = ship_ops.normalize_shipments(
        raw_ship.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))
        .withColumn("_landing", F.col("ingested_at").cast("date")).where(in_batch).drop("_landing")
    ).checkpoint(eager=True)
    batch_weather = weather_ops.weather_ingest(
        raw_resp.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))
        .withColumn("_landing", F.col("fetched_at").cast("date")).where(in_batch).drop("_landing")
    ).checkpoint(eager=True)
    # one row per touched calendar day: bounded by the calendar, not the data
    ship_days = [r[0] for r in batch_ship.select(record_day()).distinct().collect()]
    weather_days = [r[0] for r in batch_weather.select("date").distinct().collect()]
    if ship_days:
        merged = ship_ops.merge_current_shipments(state.shipments.read(ship_days), batch_ship)
        state.shipments.rewrite_days(merged.withColumn("record_day", record_day()), ship_days, "record_day")
    if weather_days:
        stored = state.weather.read(weather_days)
        merged = weather_ops.merge_latest_weather(stored, batch_weather)
        state.weather.rewrite_days(merged, weather_days, "date")
    every = state.shipments.read()
    reached = [] if every is None or not weather_days else [
        r[0] for r in every.where(_day_filter("event_date", weather_days)).select(record_day()).distinct().collect()]
    days = list(set(ship_days) | set(reached))
    if not days:
        return
    current = state.shipments.read(days)
    weather = None if current is None else state.weather.read(
        [r[0] for r in current.select("event_date").distinct().collect()])
    if current is None or weather is None:
        rows = spark.createDataFrame([], schemas.FACT).withColumn("event_day", F.lit(None).cast("date"))
    else:
        joined = fact_ops.join_origin_weather(current, weather_ops.severity_daily(weather))
        rows = (joined.withColumn("event_day", record_day())
                .withColumn("delay_risk_score",
                            delay_risk_score("weather_severity_score", "route_difficulty_index"))
                .select(*schemas.FACT_COLUMNS, "event_day"))
    state.fact.rewrite_days(rows, days)


def fact_incremental_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             landings_per_step: int | None = None) -> DataFrame:
    """Keep the stored fact current as weather revisions and late records land,
    rewriting only the event days the pending landing days touch.

    Pending landing days are processed in steps of ``landings_per_step`` (all
    at once by default, the catch-up mode); each processed day is logged after
    its step is stored, so a restart resumes after the last logged one."""
    root = (out_dir or new_run_dir(spark, "fact_incremental")).rstrip("/")
    state = IncrementalState(spark, root)
    done = _logged(spark, root, "landings")
    pending = [d for d in _landing_days(spark, tables_dir) if d.isoformat() not in done]
    size = landings_per_step or max(len(pending), 1)
    for i in range(0, len(pending), size):
        step = pending[i:i + size]
        refresh_landings(spark, tables_dir, state, step)
        _append_log(spark, root, "landings", *[landing.isoformat() for landing in step])
    return state.fact.read()
