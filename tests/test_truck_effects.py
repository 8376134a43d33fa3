"""Truck effects equal the exact solution of their equations, on shipments made up for the tests and on a whole table."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiprisk.operators import truck_effects as steps
from shiprisk.operators.truck_effects import truck_effects
from shiprisk.plans import inputs, modeling

COLUMNS = "truck_id string, origin string, destination string, delay_minutes int"


def solved(rows, pull=10.0):
    """Effects from the dense equations of all levels and effects."""
    rows = [r for r in rows if None not in r]
    routes, trucks = sorted({r[1:3] for r in rows}), sorted({r[0] for r in rows})
    x = np.zeros((len(rows), len(routes) + len(trucks)))
    for i, (truck, *route, _) in enumerate(rows):
        x[i, routes.index(tuple(route))] = x[i, len(routes) + trucks.index(truck)] = 1
    weights = np.diag([0.0] * len(routes) + [pull] * len(trucks))
    found = np.linalg.solve(x.T @ x + weights, x.T @ np.array([r[3] for r in rows], dtype=float))
    return dict(zip(trucks, found[len(routes):]))


def test_effects_of_trucks_on_hard_and_easy_routes(spark):
    pick = random.Random(4)
    rows = [(f"t{t}", "a", f"r{r}", 10 * r + 5 * t + pick.randint(-3, 3))
            for t in range(8) for r in range(6) for _ in range(pick.randint(0, 40) if (t + r) % 3 else 0)]
    rows += [("alone", "x", "y", 90)] * 3 + [("alone too", "y", "x", -5), ("t1", "a", "r1", None), (None, "a", "r1", 7), ("t1", None, "r1", 7)]
    result = truck_effects(spark.createDataFrame(rows, COLUMNS)).collect()
    expected = solved(rows)
    assert {r.truck_id: r.effect_minutes for r in result} == pytest.approx(expected, abs=2e-4)
    delays = [r[3] for r in rows if r[0] == "t2"]
    assert next((r.shipments, r.avg_delay) for r in result if r.truck_id == "t2") == (len(delays), pytest.approx(np.mean(delays)))


def test_no_shipments_and_equal_delays(spark):
    assert truck_effects(spark.createDataFrame([], COLUMNS)).count() == 0
    rows = truck_effects(spark.createDataFrame([("a", "x", "y", 4), ("b", "x", "y", 4)], COLUMNS)).collect()
    assert [r.effect_minutes for r in rows] == [0.0, 0.0]


def test_effects_of_a_whole_table(spark, small_dir):
    rows = [tuple(r) for r in inputs.shipments_current(spark, small_dir).select("truck_id", "origin", "destination", "delay_minutes").collect()]
    result = modeling.truck_delay_effects(spark, small_dir).collect()
    assert {r.truck_id: r.effect_minutes for r in result} == pytest.approx(solved(rows), abs=2e-4)


def test_sums_are_stored_close_together_by_truck(spark, scratch):
    cells = spark.range(4000).select((F.col("id") % 40).cast("string").alias("truck_id"), F.col("id").alias("n"))
    stored = steps.stored_by(cells, scratch, "truck_id")
    assert stored.count() == 4000
    assert stored.select("truck_id", F.input_file_name()).distinct().count() == 40


def test_more_trucks_and_routes_than_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(steps, "DEFAULT_BROADCAST_ROWS", 1)
    rows = [(f"t{i % 5}", "a", f"r{i % 3}", i * i % 50) for i in range(60)]
    result = truck_effects(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.truck_id: r.effect_minutes for r in result} == pytest.approx(solved(rows), abs=2e-4)
