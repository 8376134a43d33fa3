"""Flattening of weather responses, verdicts and the latest-fetch rule.

All response bodies below are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shiprisk import schemas
from shiprisk.operators import weather as w


def _responses(spark, rows):
    return spark.createDataFrame(rows, schemas.WEATHER_RESPONSES)


def _body(days, p=None, wind=None, t=None, drop=()):
    daily = {"time": days,
             "precipitation_sum": p if p is not None else [0.0] * len(days),
             "wind_speed_10m_max": wind if wind is not None else [0.0] * len(days),
             "temperature_2m_max": t if t is not None else [10.0] * len(days)}
    for k in drop:
        daily.pop(k)
    return json.dumps({"latitude": 1.0, "daily": daily})


AT = dt.datetime(2025, 1, 2, 6, 0, 0)


def test_verdicts_in_order(spark):
    rows = [
        (1, "A", AT, 200, _body(["2025-01-01", "2025-01-02"])),
        (2, "A", AT, 503, "<html>unavailable</html>"),
        (3, "A", AT, None, None),
        (4, "A", AT, 200, "{}"),
        (5, "A", AT, 200, '{"daily": {"time": ["2025-01-01"'),
        (6, "A", AT, 200, _body(["2025-01-01", "2025-01-02"], p=[1.0])),
        (7, "A", AT, 200, _body(["2025-01-01"], drop=("temperature_2m_max",))),
        (8, "A", AT, 200, _body(["2025-01-01"], p=[1.0, 2.0, 3.0])),
        (9, "A", AT, 200, None),
        (10, "A", AT, 204, ""),
        (11, "A", AT, 200, "[1, 2]"),
        (12, "A", AT, 200, _body([])),
    ]
    got = {r["fetch_id"]: (r["verdict"], r["n_days"])
           for r in w.response_verdicts(_responses(spark, rows)).collect()}
    assert got == {1: ("ok", 2), 2: ("failed_status", 0), 3: ("failed_status", 0), 4: ("no_days", 0),
                   5: ("not_json", 0), 6: ("short_metric", 0), 7: ("missing_metric", 0),
                   8: ("ok", 1), 9: ("not_json", 0), 10: ("failed_status", 0), 11: ("not_json", 0),
                   12: ("no_days", 0)}


def test_flatten_fills_nulls_and_ignores_extra_elements(spark):
    body = _body(["2025-01-01", "2025-01-02"], p=[None, 2.5, 9.0], wind=[3.0, None], t=[None, 4.0])
    daily = w.weather_ingest(_responses(spark, [(7, "Fès", AT, 200, body)])).orderBy("day_index").collect()
    assert [(r.city, r.day_index, r.date, r.precipitation_mm, r.max_wind_kmh, r.max_temp_c) for r in daily] == [
        ("Fès", 0, dt.date(2025, 1, 1), 0.0, 3.0, 0.0),
        ("Fès", 1, dt.date(2025, 1, 2), 2.5, 0.0, 4.0)]


def test_failures_and_quarantine(spark):
    rows = [(1, "A", AT, 200, "{}"), (2, "B", AT, 429, "slow down"), (3, "C", AT, None, None),
            (4, "D", AT, 200, "not json")]
    classified = w.classify_responses(_responses(spark, rows))
    assert sorted(r.fetch_id for r in w.fetch_failures(_responses(spark, rows)).collect()) == [2, 3]
    assert [(r.fetch_id, r.reason) for r in w.quarantined_responses(classified).collect()] == [(4, "not_json")]


def _daily(spark, rows):
    return spark.createDataFrame(rows, "fetch_id long, city string, fetched_at timestamp_ntz, day_index int, "
                                       "date date, precipitation_mm double, max_wind_kmh double, max_temp_c double")


def test_latest_fetch_wins_then_fetch_id_then_first_position(spark):
    d = dt.date(2025, 1, 1)
    early, late = dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 1, 2, 5)
    rows = [(1, "A", early, 0, d, 1.0, 1.0, 1.0),
            (2, "A", late, 3, d, 2.0, 2.0, 2.0),
            (3, "A", late, 5, d, 3.0, 3.0, 3.0),
            (3, "A", late, 4, d, 4.0, 4.0, 4.0),
            (9, "a", early, 0, d, 9.0, 9.0, 9.0)]
    got = {(r.city, r.fetch_id): r.precipitation_mm for r in w.latest_weather(_daily(spark, rows)).collect()}
    assert got == {("A", 3): 4.0, ("a", 9): 9.0}


def test_merge_is_order_independent_and_idempotent(spark):
    d = dt.date(2025, 1, 1)
    old = _daily(spark, [(1, "A", dt.datetime(2025, 1, 1, 5), 0, d, 1.0, 1.0, 1.0)])
    new = _daily(spark, [(2, "A", dt.datetime(2025, 1, 2, 5), 1, d, 2.0, 2.0, 2.0)])
    forward = w.merge_latest_weather(w.merge_latest_weather(None, old), new)
    backward = w.merge_latest_weather(w.merge_latest_weather(None, new), old)
    again = w.merge_latest_weather(forward, new)
    for df in (forward, backward, again):
        assert [(r.fetch_id, r.precipitation_mm) for r in df.collect()] == [(2, 2.0)]


def test_request_urls(spark):
    locs = spark.createDataFrame([("Casablanca", 33.5898, -7.6038), ("Tiny", 0.0001, 1.0),
                                  ("Nowhere", None, 1.0)], schemas.LOCATIONS)
    got = {r.city: r.url for r in w.weather_request_urls(locs, "https://example.test/v1/forecast").collect()}
    assert got["Casablanca"] == (
        "https://example.test/v1/forecast?latitude=33.5898&longitude=-7.6038&past_days=30&forecast_days=1"
        "&daily=precipitation_sum,wind_speed_10m_max,temperature_2m_max&timezone=Africa%2FCasablanca")
    assert "latitude=0.0001&" in got["Tiny"]
    assert got["Nowhere"] is None


def test_severity_table(spark):
    latest = spark.createDataFrame([("A", dt.date(2025, 1, 1), 21.0, 0.0, 5.0)],
                                   "city string, date date, precipitation_mm double, max_wind_kmh double, "
                                   "max_temp_c double")
    assert w.severity_daily(latest).select(F.col("weather_severity_score")).first()[0] == 5


def test_split_and_fill(spark):
    rows = [(1, "A", AT, 200, "{}"), (2, "B", AT, 204, ""), (3, "C", AT, None, None), (4, "D", AT, 503, "x")]
    good, failed = w.split_responses(_responses(spark, rows))
    assert [r.fetch_id for r in good.collect()] == [1]
    assert sorted((r.fetch_id, r.status) for r in failed.collect()) == [(2, 204), (3, None), (4, 503)]
    weather = spark.createDataFrame([("A", dt.date(2025, 1, 1), None, 3.0, None)], schemas.WEATHER_BRONZE)
    filled = w.fill_missing_measurements(weather).first()
    assert (filled.precipitation_mm, filled.max_wind_kmh, filled.max_temp_c) == (0.0, 3.0, 0.0)
