"""Delay minutes that each truck adds to what its routes explain.

Every route has a level and every truck an effect; together they fit the delays
by least squares, with a pull of the effects towards 0.  Routes' levels follow
from the effects, so only the effects are solved for, by conjugate gradients.
Shipments are summed for each truck and route first.  These sums are stored
twice, close together by route and by truck, so that every step only reads them
and shuffles little more than one row for each route and truck.  The driver
sees only three totals of each step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.operators.joins import DEFAULT_BROADCAST_ROWS
from shiprisk.operators.task_size import deal_by_key
from shiprisk.session import new_run_dir
from shiprisk.sources import datasets

PULL = 10.0  # weight of the squared effects: a truck counts as if it had ten more shipments without an effect
ROUTE = ["origin", "destination"]


def stored_by(cells: DataFrame, folder: str, *keys: str) -> DataFrame:
    """``cells`` read back from ``folder``, where rows of equal ``keys`` share few files."""
    return cells.sparkSession.read.schema(cells.schema).parquet(datasets.publish(cells.hint("rebalance", *keys), folder))


def side(df: DataFrame, rows: int) -> DataFrame:
    """A table of trucks or routes as the side of a join, sent to all tasks unless it is large."""
    return F.broadcast(df) if rows <= DEFAULT_BROADCAST_ROWS else df


def truck_effects(shipments: DataFrame, pull: float = PULL, tolerance: float = 1e-4, max_steps: int = 500,
                  landed: int | None = None) -> DataFrame:
    """Shipments, mean delay and effect in minutes of every truck.

    Shipments without truck, origin, destination or delay are left out.  No
    effect is off by more than ``tolerance`` minutes: errors are at most the
    length of the remaining residual divided by ``pull``.  Raises an error if
    ``max_steps`` don't get there.  ``landed``, the number of records behind the
    shipments, saves counting them to set the number of tasks.
    """
    run = new_run_dir(shipments.sparkSession, "truck-effects")
    complete = shipments.select("truck_id", *ROUTE, "delay_minutes").dropna()
    rows = complete.count() if landed is None else landed
    cells = (deal_by_key(complete, rows, "truck_id", *ROUTE).groupBy("truck_id", *ROUTE)
             .agg(F.count("*").alias("n"), F.sum("delay_minutes").cast("double").alias("total")))
    by_truck = stored_by(cells, f"{run}/by-truck", "truck_id")
    by_route = stored_by(by_truck, f"{run}/by-route", *ROUTE)
    routes = by_route.select(*ROUTE).distinct().count()

    def explained_by_routes(cells: DataFrame, amount: Column) -> DataFrame:
        """What the routes' means of an amount explain of its total for each truck.

        ``amount`` is the total over the shipments of one truck on one route."""
        means = cells.groupBy(*ROUTE).agg((F.sum(amount) / F.sum("n")).alias("mean"))
        return by_truck.join(side(means, routes), ROUTE).groupBy("truck_id").agg(F.sum(F.col("n") * F.col("mean")).alias("explained"))

    weight = F.col("n") + pull
    trucks = by_truck.groupBy("truck_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    state = trucks.join(explained_by_routes(by_route, F.col("total")), "truck_id").select(
        "truck_id", "n", "total", F.lit(0.0).alias("effect"), (F.col("total") - F.col("explained")).alias("residual"),
        ((F.col("total") - F.col("explained")) / weight).alias("direction")).checkpoint()

    def left(state: DataFrame) -> tuple[float, float]:
        squared = F.col("residual") * F.col("residual")
        row = state.agg(F.sum(squared), F.sum(squared / weight)).first()
        return math.sqrt(row[0] or 0.0), row[1] or 0.0

    length, size = left(state)
    count = state.count()
    steps = 0
    while length > tolerance * pull:
        if steps == max_steps:
            raise RuntimeError(f"truck effects did not settle in {max_steps} steps")
        moved = by_route.join(side(state.select("truck_id", "direction"), count), "truck_id")
        explained = explained_by_routes(moved, F.col("n") * F.col("direction"))
        state = state.join(explained, "truck_id").withColumn("change", weight * F.col("direction") - F.col("explained")) \
            .drop("explained").checkpoint()
        stride = size / state.agg(F.sum(F.col("direction") * F.col("change"))).first()[0]
        state = state.withColumn("effect", F.col("effect") + stride * F.col("direction")) \
            .withColumn("residual", F.col("residual") - stride * F.col("change")).drop("change")
        before = size
        length, size = left(state)
        state = state.withColumn("direction", F.col("residual") / weight + size / before * F.col("direction"))
        steps += 1
    return state.select("truck_id", F.col("n").alias("shipments"), (F.col("total") / F.col("n")).alias("avg_delay"),
                        F.col("effect").alias("effect_minutes"))
