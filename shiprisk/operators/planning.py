"""Plans that follow from what is missing or does not fit: weather calls to make up for gaps, and route difficulties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.operators.joins import broadcast_if_small

CALL_DAYS = 31  # consecutive dates of one city that a call to the weather service covers
NEAR_MINUTES = 1e-6  # levels that are farther from a route's delay by no more count as equally near


def missing_days(shipments: DataFrame, weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Cities and dates with ``shipments`` that leave there, but without weather."""
    days = shipments.groupBy(F.col("origin").alias("city"), F.col("event_date").alias("date")).agg(F.count("*").alias("shipments"))
    return (days.where("date is not null").join(locations.select("city"), "city", "left_semi")
            .join(weather.select("city", "date"), ["city", "date"], "left_anti"))


def fewest_calls(missing: DataFrame, call_days: int = CALL_DAYS) -> DataFrame:
    """The fewest calls that cover all missing days of each city.

    A call starts on the first day that is not covered yet; no plan can start it
    later, so none needs fewer.  A city has one entry for each of its days, a
    number bounded by the calendar."""
    kind = "array<struct<start:date,days:int,shipments:bigint>>"

    def cover(calls: Column, day: Column) -> Column:
        last = F.get(calls, F.size(calls) - 1)
        more = F.struct(last["start"].alias("start"), (last["days"] + 1).alias("days"),
                        (last["shipments"] + day["shipments"]).alias("shipments"))
        first = F.struct(day["date"].alias("start"), F.lit(1).alias("days"), day["shipments"].alias("shipments"))
        return F.when(day["date"] < F.date_add(last["start"], call_days),
                      F.concat(F.slice(calls, 1, F.size(calls) - 1), F.array(more))) \
            .otherwise(F.concat(calls, F.array(first))).cast(kind)

    days = missing.groupBy("city").agg(F.array_sort(F.collect_list(F.struct("date", "shipments"))).alias("days"))
    calls = days.select("city", F.inline(F.aggregate("days", F.array().cast(kind), cover)))
    return calls.select("city", F.col("start").alias("start_date"), F.date_add("start", call_days - 1).alias("end_date"),
                        F.col("days").alias("missing_days"), "shipments")


def review_difficulty(routes: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every route with the difficulty level whose usual delay is nearest to its own.

    The delay of a level is the mean over all shipments of its routes.  Equally
    near levels: the route's own wins, else the lowest.  Delays are summed for
    each route before they meet the table of routes."""
    delays = (shipments.where("delay_minutes is not null").groupBy("origin", "destination")
              .agg(F.count("*").alias("n"), F.sum("delay_minutes").alias("total")))
    joined = broadcast_if_small(routes.join(delays, ["origin", "destination"], "left"))
    # one row for each level in use
    levels = joined.groupBy("route_difficulty_index").agg((F.sum("total") / F.sum("n")).alias("delay")).where("delay is not null").collect()
    own = F.col("total") / F.col("n")
    known = F.array(*[F.struct(F.lit(r[0]).alias("level"), F.lit(r[1]).alias("delay")) for r in levels]) \
        .cast("array<struct<level:int,delay:double>>")
    off = lambda level: F.abs(level["delay"] - own)
    least = F.array_min(F.transform(known, off))
    near = F.transform(F.filter(known, lambda level: off(level) <= least + NEAR_MINUTES), lambda level: level["level"])
    index = F.col("route_difficulty_index")
    suggested = F.when(own.isNotNull(), F.when(F.array_contains(near, index), index).otherwise(F.array_min(near)))
    return joined.select("origin", "destination", index, F.coalesce("n", F.lit(0)).alias("shipments"), own.alias("avg_delay"),
                         suggested.alias("suggested_difficulty"))
