"""Jobs that are stopped, run again or continued, against runs in one piece."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shiprisk import schemas
from shiprisk.operators import weather
from shiprisk.operators.shipments import current_shipments
from shiprisk.plans import ingest, inputs
from shiprisk.sources import tables
from shiprisk.streaming import alerts, jobs


def shown(df, *columns):
    return sorted(map(str, df.select(*(columns or df.columns)).collect()))


def test_versions_stay_as_they_are_stored(spark, small_dir, scratch):
    landed = inputs.shipments_ingested(spark, small_dir)
    noon = F.lit("2025-07-01 12:00:00").cast("timestamp_ntz")
    early, late = landed.where(F.col("ingested_at") < noon), landed.where(F.col("ingested_at") >= noon)
    store = ingest.shipment_versions(spark, scratch)
    store.append(late, "late")
    files = set(Path(scratch).rglob("*.parquet"))
    for _ in range(2):  # the second time changes nothing
        store.append(early, "early")
    assert files < set(Path(scratch).rglob("*.parquet")) and len(store.folders()) == 2
    with pytest.raises(ValueError):
        store.append(early, "early", "other")
    history = store.history("ingested_at", "replaced_at")
    before = shown(history), shown(store.current())
    store.compact()
    assert len(store.folders()) == 1 and before == (shown(store.history("ingested_at", "replaced_at")), shown(store.current()))
    then = shown(current_shipments(early.where(F.col("ingested_at") <= F.lit("2025-05-05 05:05:05").cast("timestamp_ntz"))))
    moment = F.lit("2025-05-05 05:05:05").cast("timestamp_ntz")
    assert shown(store.as_of("ingested_at", moment)) == then
    open_then = history.where((F.col("ingested_at") <= moment) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > moment)))
    assert shown(open_then, *schemas.SHIPMENT_COLUMNS) == then


def test_a_day_that_grows_is_landed_again(spark, small_dir, scratch):
    rows = tables.shipments(spark, small_dir).where("ingested_at < timestamp_ntz'2025-01-20 00:00:00'").orderBy("ingested_at").collect()
    for part in (rows[:25], rows[25:60], rows[60:]):
        spark.createDataFrame(part, schemas.SHIPMENTS).write.mode("append").parquet(f"{scratch}/in/shipments.parquet")
        current = ingest.shipments_upsert(spark, f"{scratch}/in", f"{scratch}/out")
    assert shown(current) == shown(current_shipments(inputs.shipments_ingested(spark, f"{scratch}/in")))


def test_alerts_do_not_depend_on_batches_or_stops(spark, small_dir, scratch):
    forecasts = tables.weather_forecasts(spark, small_dir)
    months = [r[0] for r in forecasts.select(F.date_format("fetched_at", "yyyy-MM").alias("m")).distinct().orderBy("m").collect()][:6]
    for number, month in enumerate(months):
        own = forecasts.where(F.date_format("fetched_at", "yyyy-MM") == month).coalesce(1)
        own.write.parquet(f"{scratch}/in/{number}")
        if number in (2, 5):  # stops in between
            stream = alerts.forecasts_stream(spark, f"{scratch}/in/*", max_files_per_trigger=1)
            alerts.alert_stream(stream, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    forecasts.where(F.date_format("fetched_at", "yyyy-MM").isin(months)).coalesce(1).write.parquet(f"{scratch}/whole/weather_forecasts.parquet")
    whole = jobs.weather_alerts_stream(spark, f"{scratch}/whole")
    assert whole.count() > 20 and shown(spark.read.parquet(f"{scratch}/out")) == shown(whole)


def test_an_hour_stays_open_for_the_next_run_in_a_folder(spark, scratch):
    # made-up records: the second lands two hours after its hour began, in time
    eight = dt.datetime(2025, 1, 1, 8)
    for minute, landed in ((10, 30), (50, 160)):
        record = (f"{minute:08x}", eight + dt.timedelta(minutes=minute), None, "TRK-1", "Ulm", "Graz", 2, 5, eight + dt.timedelta(minutes=landed))
        spark.createDataFrame([record], schemas.SHIPMENTS).write.mode("append").parquet(f"{scratch}/in/shipments.parquet")
        hourly = jobs.streaming_origin_hourly(spark, f"{scratch}/in", f"{scratch}/out")
    assert hourly.count() == 0
    assert [r.shipments for r in jobs.streaming_origin_hourly(spark, f"{scratch}/in", f"{scratch}/out", False).collect()] == [2]


class Service:
    """A stand-in for the weather service that notes each call, and is down for one city until a file exists."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, timeout):
        if url == "c7" and not os.path.exists(f"{self.folder}/up"):
            os._exit(1)  # the worker dies with it
        with open(f"{self.folder}/calls", "a") as calls:
            calls.write(f"{url}\n")
        return 200, "{}"


def test_finished_calls_are_not_repeated(spark, scratch):
    requests = spark.createDataFrame([(f"c{i}", f"c{i}") for i in range(12)], "city string, url string")
    with pytest.raises(Exception):
        ingest.fetch_once(requests, f"{scratch}/answers", Service(scratch), concurrency=1, calls_per_write=1)
    done = ingest.answer_store(spark, f"{scratch}/answers").rows().count()
    Path(scratch, "up").touch()
    for _ in range(2):
        ingest.fetch_once(requests, f"{scratch}/answers", Service(scratch), concurrency=1, calls_per_write=1)
    assert ingest.answer_store(spark, f"{scratch}/answers").rows().select("city").distinct().count() == 12
    calls = Path(scratch, "calls").read_text().split()
    assert done > 0 and len(set(calls)) == 12
