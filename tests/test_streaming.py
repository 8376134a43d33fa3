"""Streaming jobs over a landing folder of several files, with a restart in the
middle.  Records are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from shiprisk import schemas
from shiprisk.operators import fact as fact_ops
from shiprisk.operators.shipments import normalize_shipments
from shiprisk.streaming import jobs
from shiprisk.streaming import shipments as ss
from shiprisk.streaming import weather as sw

TS = dt.datetime


def _rows():
    base = TS(2025, 1, 1, 8, 0, 0)
    rows = []
    for i in range(12):
        ev = base + dt.timedelta(minutes=20 * i, seconds=0.5)
        rows.append((f"id{i:02d}", ev, None, "TRK-1", "A" if i % 2 else "B", "C", 2, 10 + i,
                     ev + dt.timedelta(minutes=30)))
    # a replay of id00 landing later, a correction of id01, a very late record
    rows.append(rows[0][:8] + (base + dt.timedelta(hours=6),))
    rows.append(rows[1][:7] + (99, base + dt.timedelta(hours=6, minutes=5)))
    rows.append(("late", base, None, "TRK-2", "A", "C", 2, 40, base + dt.timedelta(hours=9)))
    return sorted(rows, key=lambda r: r[8])


def _land(spark, folder, rows, files=4):
    size = (len(rows) + files - 1) // files
    for i in range(files):
        part = rows[i * size:(i + 1) * size]
        spark.createDataFrame(part, schemas.SHIPMENTS).coalesce(1).write.parquet(f"{folder}/f{i:02d}")


def _stream(spark, folder):
    return ss.landing_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def test_ingest_survives_restart_exactly_once(spark, scratch):
    rows = _rows()
    _land(spark, f"{scratch}/landing", rows[:8], files=2)
    ss.ingest_stream(_stream(spark, f"{scratch}/landing"), f"{scratch}/bronze", f"{scratch}/ck").awaitTermination()
    _land(spark, f"{scratch}/landing2", rows[8:], files=2)
    # restart with the same checkpoint after more files landed
    for f in ("f00", "f01"):
        spark.read.parquet(f"{scratch}/landing2/{f}").write.parquet(f"{scratch}/landing/g{f}")
    ss.ingest_stream(_stream(spark, f"{scratch}/landing"), f"{scratch}/bronze", f"{scratch}/ck").awaitTermination()
    out = spark.read.parquet(f"{scratch}/bronze")
    assert out.count() == len(rows)
    assert all(r.event_timestamp.microsecond == 0 for r in out.collect())
    assert out.select("shipment_id").distinct().count() == len({r[0] for r in rows})


def test_dedup_keeps_first_landing_and_corrections(spark, scratch):
    rows = _rows()
    _land(spark, f"{scratch}/landing", rows)
    ss.dedup_stream(_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    out = ss.read_deduplicated(spark, f"{scratch}/out")
    assert out.count() == len(rows) - 1
    first = out.where("shipment_id = 'id00'").first()
    assert first.ingested_at == TS(2025, 1, 1, 8, 30, 0, 500000)
    assert out.where("shipment_id = 'id01'").count() == 2


def test_hourly_windows_and_late_rows(spark, scratch):
    rows = _rows()
    _land(spark, f"{scratch}/landing", rows)
    ss.end_of_input_marker(spark, f"{scratch}/control")
    clock = _stream(spark, f"{scratch}/landing").unionByName(ss.landing_stream(spark, f"{scratch}/control"))
    ss.hourly_stream(_stream(spark, f"{scratch}/landing"), clock, f"{scratch}/hourly",
                     f"{scratch}/ck1").awaitTermination()
    ss.late_rows_stream(_stream(spark, f"{scratch}/landing"), f"{scratch}/late", f"{scratch}/ck2").awaitTermination()
    hourly = ss.read_batches(spark, f"{scratch}/hourly", ss.HOURLY_SCHEMA)
    late = spark.read.parquet(f"{scratch}/late")
    counted = hourly.agg(F.sum("shipments")).first()[0]
    assert counted + late.count() == len(rows)
    assert {r.shipment_id for r in late.collect()} == {"id00", "id01", "late"}
    eight = {r.origin: r for r in hourly.where(F.col("window_start") == TS(2025, 1, 1, 8)).collect()}
    assert eight["B"].shipments == 2 and eight["A"].shipments == 1
    assert hourly.groupBy("origin", "window_start").count().where("count > 1").count() == 0


def test_fact_stream_matches_batch(spark, scratch):
    rows = _rows()
    _land(spark, f"{scratch}/landing", rows)
    severity = spark.createDataFrame([("A", dt.date(2025, 1, 1), 0.0, 0.0, 1), ("B", dt.date(2025, 1, 1), 30.0, 0.0, 5)],
                                     "city string, date date, precipitation_mm double, max_wind_kmh double, "
                                     "weather_severity_score int")
    ss.fact_stream(_stream(spark, f"{scratch}/landing"), severity, f"{scratch}/fact", f"{scratch}/ck").awaitTermination()
    streamed = sorted(map(tuple, spark.read.parquet(f"{scratch}/fact").collect()), key=str)
    batch = fact_ops.build_fact(normalize_shipments(spark.createDataFrame(rows, schemas.SHIPMENTS)), severity)
    assert streamed == sorted(map(tuple, batch.collect()), key=str)


def test_batch_cut_short_is_written_again(spark, scratch):
    rows = spark.range(5)
    rows.write.parquet(f"{scratch}/batch-000000000000-cut")  # written, but never logged
    for _ in range(2):
        ss.write_batch_once(rows, scratch, 0)
    assert ss.read_batches(spark, scratch, "id long").count() == 5


def test_hourly_job_keeps_hours_open_between_runs(spark, scratch):
    rows = _rows()
    landing = f"{scratch}/tables/shipments.parquet"
    out = f"{scratch}/out"
    # the cut lies within the allowed lateness of the last hour landed so far
    for part, more in ((rows[:5], True), (rows[5:], False)):
        spark.createDataFrame(part, schemas.SHIPMENTS).repartition(2).write.mode("append").parquet(landing)
        hourly = jobs.streaming_origin_hourly(spark, f"{scratch}/tables", out, more)
    assert hourly.agg(F.sum("shipments")).first()[0] == len(rows) - 3  # all but the late ones
    assert hourly.groupBy("origin", "window_start").count().where("count > 1").count() == 0


def test_dedup_only_appends_and_replays_change_nothing(spark, scratch):
    rows = _rows()
    store = ss.first_landings(spark, f"{scratch}/out")
    parts = [spark.createDataFrame(part, schemas.SHIPMENTS) for part in (rows[:9], rows[9:], rows[:3])]
    ss.dedup_batch(parts[0], 0, store)
    first = set(store.folders())
    for number, part in ((0, parts[0]), (1, parts[1]), (1, parts[1]), (2, parts[2]), (3, parts[0].limit(0))):
        ss.dedup_batch(part, number, store)
    assert first < set(store.folders())
    out = ss.read_deduplicated(spark, f"{scratch}/out")
    assert out.count() == len(rows) - 1
    assert out.where("shipment_id = 'id00'").first().ingested_at == TS(2025, 1, 1, 8, 30, 0, 500000)


def test_weather_batches_in_any_order_give_the_latest_fetch(spark, scratch):
    # made-up answers of the weather service
    def answer(n, hour, rain):
        body = f'{{"daily": {{"time": ["2025-01-01"], "precipitation_sum": [{rain}], "wind_speed_10m_max": [1], "temperature_2m_max": [2]}}}}'
        return n, "A", TS(2025, 1, 1, hour), 200, body

    for number, row in ((0, answer(2, 9, 5.0)), (1, answer(1, 6, 7.0)), (1, answer(1, 6, 7.0)), (2, (3, "A", TS(2025, 1, 1, 12), 500, None))):
        sw.upsert_batch(spark.createDataFrame([row], schemas.WEATHER_RESPONSES), number, scratch)
    row, = sw.read_weather(spark, scratch).collect()
    assert (row.precipitation_mm, row.fetch_id) == (5.0, 2)
    assert sw.read_weather(spark, f"{scratch}/none").count() == 0
