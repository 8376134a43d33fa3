"""Jobs that meet stored state again, on small tables written by hand."""

import datetime as dt
import json

import pytest

from shiprisk import schemas
from shiprisk.operators import models, validation
from shiprisk.plans import publish, refresh, scoring
from shiprisk.session import work_root
from shiprisk.sources.warehouse import LakeWarehouse

JUNE, JULY = dt.date(2025, 6, 10), dt.date(2025, 7, 20)


def response(fetch_id, city, day, rain=0.0):
    days = [(day - dt.timedelta(days=i)).isoformat() for i in range(3)]
    body = json.dumps({"daily": {"time": days, "precipitation_sum": [rain] * 3, "wind_speed_10m_max": [1.0] * 3,
                                 "temperature_2m_max": [20.0] * 3}})
    return fetch_id, city, dt.datetime.combine(day, dt.time(6)), 200, body


def shipment(number, when, landed, origin="Ulm", day=None, delay=10):
    return (f"{number:08x}", when, day or (when.date() if when else None), "TRK-1", origin, "Graz", 2, delay, landed)


def at(day, hour=12):
    return dt.datetime.combine(day, dt.time(hour))


@pytest.fixture
def tables(spark, scratch):
    def write(shipments, responses):
        frames = {"shipments": (shipments, schemas.SHIPMENTS), "weather_responses": (responses, schemas.WEATHER_RESPONSES),
                  "locations": ([("Ulm", 48.4, 10.0)], schemas.LOCATIONS), "routes": ([("Ulm", "Graz", 2)], schemas.ROUTES)}
        for name, (rows, schema) in frames.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def shown(df):
    return sorted(map(str, df.collect()))


def test_two_days_in_one_folder_each_give_their_own_window(spark, tables, tmp_path):
    root = tables([shipment(1, at(JUNE), at(JUNE, 13)), shipment(2, at(JULY), at(JULY, 13))],
                  [response(1, "Ulm", JUNE), response(2, "Ulm", JULY)])
    ids = [[r.shipment_id for r in refresh.daily_refresh(spark, root, day, out_dir=str(tmp_path)).collect()]
           for day in (JUNE, JULY, JUNE)]
    assert ids == [["00000001"], ["00000002"], ["00000001"]]


@pytest.fixture
def revised(tables):
    """A newest version without weather, a null time whose date changes, and a day without any match."""
    next_day = JUNE + dt.timedelta(days=1)
    return tables([
        shipment(1, at(JUNE), at(JUNE, 13)), shipment(1, at(JUNE), at(next_day), origin="Nowhere"),
        shipment(2, None, at(JUNE, 13), day=JUNE), shipment(2, None, at(next_day), day=JUNE - dt.timedelta(days=1)),
        shipment(3, at(JUNE), at(JUNE, 14)), shipment(4, at(JUNE), at(JUNE + dt.timedelta(days=2)), origin="Nowhere"),
    ], [response(1, "Ulm", JUNE)])


@pytest.mark.parametrize("step", [1, None])
def test_merged_landings_equal_the_fact_of_all_data(spark, revised, step):
    expected = shown(scoring.fact_build_current(spark, revised))
    assert len(expected) == 2
    assert shown(publish.warehouse_upsert(spark, revised, days_per_merge=step)) == expected
    assert shown(refresh.fact_incremental_refresh(spark, revised, landings_per_step=step)) == expected


def test_loads_and_upserts_of_one_table_see_each_other(spark, revised, scratch):
    table = LakeWarehouse(spark, f"{scratch}/warehouse")
    fact = shown(scoring.fact_build_current(spark, revised))
    # made up: an older copy of record 3 that the upsert replaces, and a record that it doesn't know
    loaded = [("00000003", at(JUNE), "TRK-9", "Ulm", "Graz", 99, 1, 2, 1.5),
              ("00000009", at(JULY), "TRK-9", "Ulm", "Graz", 5, 1, 2, 1.5)]
    rows = spark.createDataFrame(loaded, schemas.FACT)
    both = sorted(fact + shown(rows.where("shipment_id = '00000009'")))
    for _ in range(2):
        table.replace(schemas.FACT_TABLE, rows)
        assert shown(table.read(schemas.FACT_TABLE)) == shown(rows)
        assert shown(publish.warehouse_upsert(spark, revised, table)) == both
    assert shown(publish.warehouse_load(spark, revised, table)) == shown(scoring.fact_build(spark, revised))


def test_a_constant_column_has_no_correlation_and_no_line(spark):
    rows = [("a", at(JUNE), JUNE, "t", "o", 1, 1 + i % 5, 7 * i % 50, 3.4) for i in range(196)]
    fact = spark.createDataFrame([dict(zip(
        ("weather_severity_score", "route_difficulty_index", "delay_minutes", "delay_risk_score"), r[5:], strict=True))
        for r in rows]).repartition(4)
    found = {r.feature: r.correlation for r in validation.feature_correlations(fact).collect()}
    assert found["weather_severity_score"] is None and found["route_difficulty_index"] is not None
    line = validation.trend_fit(fact).first()
    assert line.n == 196 and line.slope is None and line.r2 is None
    assert models.linear_model(fact, "weather_severity_score", "route_difficulty_index", "delay_minutes").first()[1] is None


def test_every_weighting_is_listed_for_an_empty_fact(spark):
    rows = validation.weight_sweep(spark.createDataFrame([], schemas.FACT)).collect()
    assert len(rows) == 11 and all(r.correlation is None for r in rows)


def test_a_cluster_without_a_shared_folder_is_refused():
    class Session:
        """A stand-in for a session on a cluster that has no checkpoint folder."""
        conf = {}

        class sparkContext:
            master = "yarn"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(Session)
