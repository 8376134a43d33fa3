"""Ingestion jobs: weather responses to bronze weather, landed shipments to
bronze shipments, and the current-version tables built from them."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk import schemas
from shiprisk.operators import repairs
from shiprisk.operators import shipments as ship_ops
from shiprisk.operators import weather as weather_ops
from shiprisk.plans import inputs
from shiprisk.session import new_run_dir, work_root
from shiprisk.sources import csv, datasets, tables
from shiprisk.sources.version_store import VersionStore
from shiprisk.sources.weather_service import Transport, fetch_weather, http_transport

FORECAST_ENDPOINT = "https://api.open-meteo.com/v1/forecast"


def land_weather(responses: DataFrame, out_dir: str) -> DataFrame:
    """Flatten responses and land every output of a weather ingest run under ``out_dir``:

    * ``failures``   -- non-200 calls (city, status), so the run can go on without them;
    * ``quarantine`` -- malformed status-200 responses with the reason;
    * ``daily``      -- the flattened rows (Parquet, keyed by fetch_id, day_index);
    * ``bronze``     -- bronze weather CSV (city, date, measurements), replaced
      only when the run yields rows.

    Responses are classified once and materialised (a checkpoint in the shared
    folder), so each output reuses the parse instead of repeating it.
    Returns the flattened daily rows.
    """
    classified = weather_ops.classify_responses(responses).checkpoint(eager=True)
    datasets.publish(weather_ops.fetch_failures(classified), f"{out_dir}/failures")
    datasets.publish(weather_ops.quarantined_responses(classified), f"{out_dir}/quarantine")
    daily_path = datasets.publish(weather_ops.flatten_daily(classified), f"{out_dir}/daily")
    daily = responses.sparkSession.read.parquet(daily_path)
    csv.csv_sink_if_nonempty(daily, f"{out_dir}/bronze", schemas.WEATHER_BRONZE_COLUMNS)
    return daily


def weather_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten weather responses into one row per city and day of each good
    response, filling missing measurements, and land the bronze weather table."""
    out = out_dir or new_run_dir(spark, "weather_ingest")
    return land_weather(tables.weather_responses(spark, tables_dir), out)


def weather_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the responses into the stored current-weather table by (city, date),
    newer fetches replacing older values, and return the table."""
    base = out_dir or f"{new_run_dir(spark, 'weather_latest')}/weather"
    stored = None
    current = datasets.current_path(spark, base)
    if current is not None:
        stored = spark.read.parquet(current)
    merged = weather_ops.merge_latest_weather(stored, inputs.weather_daily(spark, tables_dir))
    path = datasets.publish(merged, base)
    return spark.read.parquet(path).drop("day_index")


def response_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and yielded day count of every weather response."""
    return weather_ops.response_verdicts(tables.weather_responses(spark, tables_dir))


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather calls that failed, by city and status."""
    return weather_ops.fetch_failures(tables.weather_responses(spark, tables_dir))


def weather_requests(spark: SparkSession, tables_dir: str, base: str = FORECAST_ENDPOINT,
                     past_days: int = 30, forecast_days: int = 1,
                     zone: str = "Africa/Casablanca") -> DataFrame:
    """One weather service request address per location."""
    return weather_ops.weather_request_urls(tables.locations(spark, tables_dir), base, past_days,
                                            forecast_days, zone)


def shipments_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read landed records with the declared schema, normalise event time and land
    the bronze shipments table."""
    base = out_dir or f"{new_run_dir(spark, 'shipments_ingest')}/shipments"
    path = datasets.publish(inputs.shipments_ingested(spark, tables_dir), base)
    return spark.read.schema(schemas.SHIPMENTS).parquet(path)


def shipment_versions(spark: SparkSession, root: str) -> VersionStore:
    """The store of all versions of shipment records under ``root``."""
    return VersionStore(spark, root, schemas.SHIPMENTS, ship_ops.RECORD_KEY, ship_ops.version_order())


def land_shipment_days(spark: SparkSession, tables_dir: str, store: VersionStore) -> None:
    """Append the records of every calendar day of landing to the store.

    A day is a batch.  How many records it had is part of its name, so a day that was
    loaded before its end is read again later; rows that come twice change nothing.
    All days that are new are written together, and a daily run has one."""
    landed = tables.shipments(spark, tables_dir)
    day = F.col("ingested_at").cast("date")
    # one row for each calendar day
    days = {r.day: f"{r.day}#{r.n}" for r in landed.groupBy(day.alias("day")).agg(F.count("*").alias("n")).collect()}
    known = store.batches()
    new = sorted(d for d, name in days.items() if d is not None and name not in known)
    if new:
        # the range of times reaches the scan, the list of days decides
        first, end = (F.lit(d).cast("timestamp_ntz") for d in (new[0], new[-1] + dt.timedelta(days=1)))
        rows = landed.where((F.col("ingested_at") >= first) & (F.col("ingested_at") < end) & day.isin(new))
        store.append(ship_ops.normalize_shipments(rows), *[days[d] for d in new])


def shipments_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the current version of each record as replays, re-sends and corrections land.

    Only days that landed since the last run are read and written; the current
    versions are picked when the table is read."""
    store = shipment_versions(spark, out_dir or f"{new_run_dir(spark, 'shipments_upsert')}/versions")
    land_shipment_days(spark, tables_dir, store)
    return store.current()


def shipments_version_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each record as it landed, with the time at which the next one replaced it."""
    store = shipment_versions(spark, out_dir or f"{new_run_dir(spark, 'shipments_versions')}/versions")
    land_shipment_days(spark, tables_dir, store)
    return store.history("ingested_at", "replaced_at")


def shipments_trailing_window(spark: SparkSession, tables_dir: str,
                              as_of: dt.date | str = "2025-06-30", days: int = 30) -> DataFrame:
    """Records whose event date lies in the trailing window a daily run covers.

    The window is applied to the raw columns first (pushed into the scan), then
    exactly on the normalised event date."""
    raw = ship_ops.raw_event_window(tables.shipments(spark, tables_dir), as_of, days)
    return ship_ops.trailing_window(ship_ops.normalize_shipments(raw), as_of, days)


def route_difficulty_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with the route table's difficulty for its directed route."""
    return ship_ops.lookup_route_difficulty(inputs.shipments_ingested(spark, tables_dir),
                                            tables.routes(spark, tables_dir))


def shipment_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside records breaking validity rules, with every reason; land the
    quarantine table and pass the clean records on to clean bronze."""
    out = out_dir or new_run_dir(spark, "shipment_quarantine")
    bad, clean = ship_ops.quarantine_split(tables.shipments(spark, tables_dir),
                                           tables.locations(spark, tables_dir),
                                           tables.routes(spark, tables_dir))
    bad_path = datasets.publish(bad, f"{out}/quarantine")
    datasets.publish(ship_ops.normalize_shipments(clean), f"{out}/clean")
    return spark.read.parquet(bad_path)


def shipments_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair misspelled cities and trucks, swapped directions and missing difficulties of the
    landed records, and land them as the cleansed shipments table; the landed ones stay as they are."""
    repaired = repairs.repair_shipments(inputs.shipments_ingested(spark, tables_dir), tables.locations(spark, tables_dir),
                                        tables.routes(spark, tables_dir))
    return spark.read.parquet(datasets.publish(repaired, out_dir or f"{new_run_dir(spark, 'shipments_repair')}/cleansed"))


def shipments_csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land records as header CSV in the fixed column order and read them back
    with the declared schema."""
    base = out_dir or f"{new_run_dir(spark, 'shipments_csv')}/shipments_csv"
    csv.csv_sink(inputs.shipments_ingested(spark, tables_dir), base, schemas.SHIPMENT_COLUMNS)
    return csv.csv_scan_current(spark, base, schemas.SHIPMENTS)


def answer_store(spark: SparkSession, root: str) -> VersionStore:
    """Answers of the weather service that one run has stored under ``root``."""
    return VersionStore(spark, root, schemas.WEATHER_RESPONSES, ["city"], [F.desc("fetched_at"), F.desc("fetch_id")])


def fetch_once(requests: DataFrame, root: str, transport: Transport = http_transport, timeout: float = 10.0,
               concurrency: int = 8, calls_per_write: int = 10_000) -> None:
    """Call the service for every ``city, url`` that has no answer under ``root`` yet.

    Answers are stored after every ``calls_per_write`` calls, so a run that is
    stopped or tried again repeats none of those before.  A failed call is an
    answer too, with its status, or null if there was no connection."""
    spark = requests.sparkSession
    store = answer_store(spark, root)
    work_root(spark)
    left = requests.join(store.rows().select("city"), "city", "left_anti").checkpoint(eager=True)
    parts = -(-left.count() // calls_per_write)
    for part in range(parts):
        own = left.where(F.pmod(F.xxhash64("city", "url"), F.lit(parts)) == part)
        token = uuid.uuid4().hex
        answers = fetch_weather(own, transport, timeout, concurrency).withColumns(
            {"fetched_at": F.localtimestamp(), "fetch_id": F.xxhash64(F.lit(token), "city")})
        store.append(answers, token)


def fetch_weather_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            base: str = FORECAST_ENDPOINT, transport: Transport = http_transport,
                            timeout: float = 10.0, concurrency: int = 8) -> DataFrame:
    """Call the weather service once per location and land the answers as a new
    version of a responses table (fetch_id, city, fetched_at, status, body).

    Calls have side effects, so the answers are landed before anything reads
    them; timeouts and connection errors are rows with a null status.  A fetch
    id is a 64-bit hash of a per-run token, the city and the row id."""
    out = out_dir or f"{new_run_dir(spark, 'weather_fetch')}/responses"
    requests = weather_ops.weather_request_urls(tables.locations(spark, tables_dir), base)
    answers = fetch_weather(requests, transport, timeout, concurrency)
    token = uuid.uuid4().hex
    landed = answers.select(
        F.xxhash64(F.lit(token), F.col("city"), F.monotonically_increasing_id()).alias("fetch_id"), "city",
        F.localtimestamp().alias("fetched_at"), "status", "body")
    path = datasets.publish(landed, out)
    return spark.read.schema(schemas.WEATHER_RESPONSES).parquet(path)
