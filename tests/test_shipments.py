"""Shipment normalisation, current versions, windows, route lookup and rules."""

import datetime as dt

from shiprisk import schemas
from shiprisk.operators import quality as q
from shiprisk.operators import shipments as s

TS = dt.datetime


def _ship(spark, rows):
    return spark.createDataFrame(rows, schemas.SHIPMENTS)


def _row(sid="00123456", ts=TS(2025, 3, 9, 2, 30, 0, 250000), date=dt.date(2025, 3, 9), truck="TRK-101",
         origin="A", dest="B", diff=2, delay=20, ing=TS(2025, 3, 9, 4, 0, 0)):
    return (sid, ts, date, truck, origin, dest, diff, delay, ing)


def test_whole_seconds_independent_of_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = [_row(ts=TS(2024, 3, 10, 2, 30, 0, 250000), date=None),
                _row(ts=TS(1969, 12, 31, 23, 59, 59, 500000), date=None),
                _row(ts=None, date=dt.date(2025, 1, 5))]
        out = s.normalize_shipments(_ship(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.event_timestamp, r.event_date) for r in out] == [
        (TS(2024, 3, 10, 2, 30), dt.date(2024, 3, 10)),
        (TS(1969, 12, 31, 23, 59, 59), dt.date(1969, 12, 31)),
        (None, dt.date(2025, 1, 5))]
    assert out[0].shipment_id == "00123456"


def test_current_version_rules(spark):
    t = TS(2025, 1, 1, 8)
    rows = [_row(sid="a", ts=t, delay=10, ing=TS(2025, 1, 1, 9)),
            _row(sid="a", ts=t, delay=30, ing=TS(2025, 1, 3, 9)),   # correction, later
            _row(sid="a", ts=t, delay=10, ing=TS(2025, 1, 2, 9)),   # replay in between
            _row(sid="b", ts=None, delay=5, ing=TS(2025, 1, 1, 9)),
            _row(sid="b", ts=None, delay=7, ing=TS(2025, 1, 1, 9)),  # tie: greater delay wins
            _row(sid="c", ts=t, delay=None, diff=3, ing=TS(2025, 1, 1, 9)),
            _row(sid="c", ts=t, delay=None, diff=None, ing=TS(2025, 1, 1, 9))]
    got = {r.shipment_id: (r.delay_minutes, r.route_difficulty_index)
           for r in s.current_shipments(_ship(spark, rows)).collect()}
    assert got == {"a": (30, 2), "b": (7, 2), "c": (None, 3)}
    # merging batches in any order gives the same table
    first, second = _ship(spark, rows[:2]), _ship(spark, rows[2:])
    a = s.merge_current_shipments(s.merge_current_shipments(None, first), second)
    b = s.merge_current_shipments(s.merge_current_shipments(None, second), first)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_trailing_window_edges(spark):
    as_of = dt.date(2025, 6, 30)
    days = [as_of - dt.timedelta(days=31), as_of - dt.timedelta(days=30), as_of,
            as_of + dt.timedelta(days=1), None]
    rows = [_row(sid=str(i), date=d) for i, d in enumerate(days)]
    kept = sorted(r.shipment_id for r in s.trailing_window(_ship(spark, rows), as_of, 30).collect())
    assert kept == ["1", "2"]


def test_route_lookup_is_directional_and_exact(spark):
    routes = spark.createDataFrame([("Rabat", "Tangier", 2)], schemas.ROUTES)
    rows = [_row(sid="k", origin="Rabat", dest="Tangier", diff=4),
            _row(sid="r", origin="Tangier", dest="Rabat", diff=4),
            _row(sid="c", origin="rabat", dest="Tangier", diff=None),
            _row(sid="n", origin=None, dest="Tangier", diff=1)]
    got = {r.shipment_id: (r.route_difficulty_index, r.source_difficulty)
           for r in s.lookup_route_difficulty(_ship(spark, rows), routes).collect()}
    assert got == {"k": (2, 4), "r": (None, 4), "c": (None, None), "n": (None, 1)}


def test_quarantine_reasons(spark):
    locations = spark.createDataFrame([("A", 1.0, 1.0), ("B", 2.0, 2.0)], schemas.LOCATIONS)
    routes = spark.createDataFrame([("A", "B", 2)], schemas.ROUTES)
    rows = [_row(sid="ok", ts=TS(2025, 1, 1, 8), date=dt.date(2025, 1, 1)),
            _row(sid="t", ts=None, truck="trk-1", date=dt.date(2025, 1, 1)),
            _row(sid="d", ts=TS(2025, 1, 1, 8), date=dt.date(2025, 1, 2), delay=-3, diff=7),
            _row(sid="o", ts=TS(2025, 1, 1, 8), date=dt.date(2025, 1, 1), origin=" A", truck="TRK-12\n"),
            _row(sid="x", ts=TS(2025, 1, 1, 8), date=dt.date(2025, 1, 1), dest="A", delay=None)]
    bad, clean = s.quarantine_split(_ship(spark, rows), locations, routes)
    got = {r.shipment_id: r.reasons for r in bad.collect()}
    assert got == {"t": ["bad_truck", "missing_time"],
                   "d": ["bad_delay", "bad_difficulty", "date_mismatch"],
                   "o": ["bad_truck", "unknown_origin", "unknown_route"],
                   "x": ["bad_delay", "unknown_route"]}
    assert [r.shipment_id for r in clean.collect()] == ["ok"]
    report = {r.rule: r.violations for r in q.shipment_quality_report(_ship(spark, rows), locations,
                                                                      routes).collect()}
    assert report["any"] == 4 and report["bad_delay"] == 2 and report["missing_time"] == 1
    assert len(report) == 8


def test_raw_prefilter_matches_exact_window(spark):
    as_of = dt.date(2025, 6, 30)
    rows = [_row(sid="a", ts=TS(2025, 5, 31, 0, 0, 0), date=None),
            _row(sid="b", ts=TS(2025, 5, 30, 23, 59, 59, 900000), date=dt.date(2025, 6, 1)),
            _row(sid="c", ts=TS(2025, 6, 30, 23, 59, 59, 999999), date=None),
            _row(sid="d", ts=TS(2025, 7, 1, 0, 0, 0), date=dt.date(2025, 6, 30)),
            _row(sid="e", ts=None, date=dt.date(2025, 6, 15)),
            _row(sid="f", ts=None, date=dt.date(2025, 7, 15)),
            _row(sid="g", ts=None, date=None)]
    df = _ship(spark, rows)
    exact = s.trailing_window(s.normalize_shipments(df), as_of, 30)
    fast = s.trailing_window(s.normalize_shipments(s.raw_event_window(df, as_of, 30)), as_of, 30)
    assert sorted(r.shipment_id for r in fast.collect()) == sorted(r.shipment_id for r in exact.collect()) \
        == ["a", "c", "e"]


def test_whole_second_cut_matches_python_truncation(spark):
    import random
    rng = random.Random(7)
    base = TS(1960, 1, 1)
    stamps = [base + dt.timedelta(microseconds=rng.randrange(0, 80 * 365 * 86_400 * 1_000_000))
              for _ in range(300)]
    rows = [_row(sid=str(i), ts=t, date=None) for i, t in enumerate(stamps)]
    out = {r.shipment_id: (r.event_timestamp, r.event_date) for r in s.normalize_shipments(_ship(spark, rows)).collect()}
    for i, t in enumerate(stamps):
        cut = t.replace(microsecond=0)
        assert out[str(i)] == (cut, cut.date())
