"""CSV landing round trips, versioned datasets, range predicates and the
weather-service client.  Values below are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from shiprisk import schemas
from shiprisk.sources import csv, datasets, jdbc, warehouse
from shiprisk.sources.warehouse import LakeWarehouse, merge_versions
from shiprisk.sources.weather_service import fetch_weather

TS = dt.datetime


def test_csv_round_trip_keeps_everything(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [("00123456", TS(2025, 3, 9, 2, 30, 1), dt.date(2025, 3, 9), " TRK-1", "Fès ", "Nôbyry Nova", 3, 15,
             TS(2025, 3, 9, 4, 0, 0, 123456)),
            ("12e45678", None, None, "", None, 'with "quote", comma', None, None, TS(2025, 1, 1))]
    df = spark.createDataFrame(rows, schemas.SHIPMENTS)
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        path = csv.csv_sink(df, f"{scratch}/ship", schemas.SHIPMENT_COLUMNS)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        back = csv.csv_scan(spark, path, schemas.SHIPMENTS).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
    header = spark.read.text(path).first()[0]
    assert header == ",".join(schemas.SHIPMENT_COLUMNS)


def test_csv_keeps_line_breaks_quotes_and_backslashes(spark, scratch):
    texts = ["a\nb", "a\r\nb\r", "\\n", "\\", "\\s\\", 'say "x\\"\n', '\\"', "\n", "plain", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    path = csv.csv_sink(df.coalesce(1), f"{scratch}/t", ["n", "t"])
    assert spark.read.text(path).count() == len(texts) + 1  # one line a record, so files can be split
    assert dict(map(tuple, csv.csv_scan_current(spark, f"{scratch}/t", df.schema).collect())) == dict(enumerate(texts))


def test_versions_replace_and_empty_batch_keeps_previous(spark, scratch):
    base = f"{scratch}/data"
    assert datasets.current_path(spark, base) is None
    datasets.publish(spark.range(3), base)
    datasets.publish(spark.range(5).withColumn("x", F.lit(1)), base)
    assert datasets.read_current(spark, base).count() == 5
    assert datasets.publish_if_nonempty(spark.range(0), base) is None
    assert sorted(datasets.read_current(spark, base).columns) == ["id", "x"]
    csv.csv_sink_if_nonempty(spark.range(0).select(F.col("id").cast("string").alias("a")), f"{scratch}/c", ["a"])
    assert datasets.current_path(spark, f"{scratch}/c") is None


def test_lake_warehouse_replace_and_merge(spark, scratch):
    wh = LakeWarehouse(spark, f"{scratch}/wh")
    wh.replace("t", spark.createDataFrame([(1, "a", 5)], "k int, v string, _ver int"))
    wh.replace("t", spark.createDataFrame([(2, "b", 5)], "k int, v string, _ver int"))
    assert [tuple(r) for r in wh.read("t").collect()] == [(2, "b")]
    newer = spark.createDataFrame([(2, "c", 9), (3, "d", 1)], "k int, v string, _ver int")
    older = spark.createDataFrame([(2, "z", 1)], "k int, v string, _ver int")
    for batch in (newer, older, newer):
        wh.merge("t", batch, ["k"], [F.col("_ver").desc()])
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(2, "c"), (3, "d")]
    assert merge_versions(None, newer, ["k"], [F.col("_ver").desc()]).count() == 2


def test_range_predicates_cover_every_value_once(spark):
    values = spark.createDataFrame([(v,) for v in [None, -50, 0, 1, 14, 15, 59, 60, 119, 120, 5000]], "d int")
    for lower, upper, n in ((0, 120, 8), (0, 120, 1), (10, 11, 4), (100, 0, 3), (0, 3, 10)):
        preds = jdbc.range_predicates("d", lower, upper, n)
        hits = sum(values.where(p).count() for p in preds)
        assert hits == values.count(), (lower, upper, n, preds)


class _FakeService:
    """Answers made up for the test: one good city, one server error, one timeout."""

    def __call__(self, url, timeout):
        if "latitude=1.0000" in url:
            return 200, '{"daily": {"time": []}}'
        if "latitude=2.0000" in url:
            return 503, "<html>busy</html>"
        raise TimeoutError("no answer")


def test_fetch_returns_errors_as_rows(spark):
    reqs = spark.createDataFrame([("A", "http://svc?latitude=1.0000"), ("B", "http://svc?latitude=2.0000"),
                                  ("C", "http://svc?latitude=3.0000"), ("D", None)], "city string, url string")
    got = {r.city: (r.status, r.body) for r in fetch_weather(reqs, _FakeService(), concurrency=2).collect()}
    assert got == {"A": (200, '{"daily": {"time": []}}'), "B": (503, "<html>busy</html>"),
                   "C": (None, None), "D": (None, None)}


def test_day_partitioned_merge_rewrites_only_touched_days(spark, scratch):
    wh = LakeWarehouse(spark, f"{scratch}/wh")
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    first = spark.createDataFrame([(1, "a", 5, d1), (2, "b", 5, d2), (3, "n", 1, None)],
                                  "k int, v string, _ver int, _day date")
    later = spark.createDataFrame([(1, "z", 9, d1), (2, "old", 1, d2)], "k int, v string, _ver int, _day date")
    for batch in (first, later, later):
        wh.merge("t", batch, ["k"], [F.col("_ver").desc()], day_col="_day")
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(1, "z"), (2, "b"), (3, "n")]
    only_d1 = spark.createDataFrame([(4, "q", 1, d1)], "k int, v string, _ver int, _day date")
    wh.merge("t", only_d1, ["k"], [F.col("_ver").desc()], day_col="_day")
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(1, "z"), (2, "b"), (3, "n"), (4, "q")]


class _AlwaysOk:
    """Made-up answers for the test: every location gets an empty daily block."""

    def __call__(self, url, timeout):
        return 200, '{"daily": {"time": []}}'


def test_fetch_job_lands_responses(spark, small_dir, scratch):
    from shiprisk.plans import ingest
    landed = ingest.fetch_weather_responses(spark, small_dir, out_dir=f"{scratch}/resp",
                                            transport=_AlwaysOk(), concurrency=2)
    rows = landed.collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/locations.parquet").count()
    assert len({r.fetch_id for r in rows}) == len(rows) and all(r.status == 200 for r in rows)
    assert landed.schema == schemas.WEATHER_RESPONSES


def test_lake_ranged_read_returns_every_row_once_without_a_shuffle(spark, scratch, capsys):
    wh = LakeWarehouse(spark, f"{scratch}/wh")
    rows = [(v,) for v in [None, -50, 0, 1, 14, 15, 59, 60, 119, 120, 5000]]
    wh.replace("t", spark.createDataFrame(rows, "d int"))
    for lower, upper, n in ((0, 120, 8), (0, 120, 1), (10, 11, 4), (100, 0, 3)):
        got = wh.read_partitioned("t", "d", lower, upper, n)
        got.explain()
        assert "Exchange" not in capsys.readouterr().out
        assert sorted(got.collect(), key=str) == sorted(wh.read("t").collect(), key=str)


def test_new_days_are_stored_without_ranking_versions_again(spark, scratch, monkeypatch):
    ranked = []
    monkeypatch.setattr(warehouse, "merge_versions", lambda *given: ranked.append(given) or merge_versions(*given))
    lake = LakeWarehouse(spark, scratch)
    for version, value in ((1, "old"), (2, "new")):
        batch = spark.createDataFrame([("k", value, version)], "k string, v string, _ver int").withColumn("_day", F.lit("2025-01-01").cast("date"))
        lake.merge("t", batch, ["k"], [F.col("_ver").desc()], day_col="_day", one_per_key=True)
        assert [tuple(r) for r in lake.read("t").collect()] == [("k", value)]
        assert len(ranked) == version - 1
