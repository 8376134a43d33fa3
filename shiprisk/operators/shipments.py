"""Landed shipment records: normalisation, current versions, windows, lookups
and validity rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.time import to_whole_second
from shiprisk.operators.joins import broadcast_if_small
from shiprisk.schemas import SHIPMENT_COLUMNS

RECORD_KEY = ("shipment_id", "event_timestamp")

# Tie-break between distinct versions landing at the same instant: the
# greatest by these columns wins, null lowest.
VERSION_TIE_BREAK = ("delay_minutes", "route_difficulty_index", "event_date",
                     "truck_id", "origin", "destination")

# Validity rules of a landed record.
RULES = ("missing_time", "date_mismatch", "bad_truck", "unknown_origin",
         "unknown_route", "bad_difficulty", "bad_delay")
MAX_DELAY_MINUTES = 1440
TRUCK_ID_PATTERN = r"^TRK-[0-9]+\z"


def normalize_shipments(df: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Cut event time to whole seconds and derive event_date from it.

    The source event_date is kept only when event_timestamp is null.  Other
    columns are untouched; the result does not depend on the session zone.
    Columns beyond the shipment schema are dropped unless ``keep_extra``.
    """
    cut = to_whole_second("event_timestamp")
    day = F.when(F.col("event_timestamp").isNull(), F.col("event_date")).otherwise(cut.cast("date"))
    columns = df.columns if keep_extra else SHIPMENT_COLUMNS
    return df.select(*[cut.alias(c) if c == "event_timestamp" else day.alias(c) if c == "event_date"
                       else F.col(c) for c in columns])


def version_order() -> list[Column]:
    """Newest-first ordering of the versions of one record."""
    return ([F.col("ingested_at").desc_nulls_last()]
            + [F.col(c).desc_nulls_last() for c in VERSION_TIE_BREAK])


def current_shipments(df: DataFrame) -> DataFrame:
    """One row per record (shipment_id, event_timestamp): its latest landed version.

    Null timestamps form one key.  The ``row_number() = 1`` filter is limited
    map-side before the shuffle, so replays of a hot record collapse early.
    """
    w = Window.partitionBy(*RECORD_KEY).orderBy(*version_order())
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*SHIPMENT_COLUMNS))


def trailing_window(df: DataFrame, as_of: dt.date | str, days: int = 30,
                    date_col: str = "event_date") -> DataFrame:
    """Rows whose date lies from ``as_of - days`` to ``as_of`` inclusive."""
    end = F.lit(as_of).cast("date")
    return df.where(F.col(date_col).between(F.date_sub(end, days), end))


def raw_event_window(raw: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Pre-filter landed records, on their raw columns, to those whose normalised
    event date can fall in the trailing window.

    The normalised date is the date of event_timestamp (cutting seconds never
    changes it), or the landed event_date when the timestamp is null, so this
    is exact; being plain comparisons on stored columns it is pushed into the
    Parquet scan and skips row groups outside the window."""
    end = dt.date.fromisoformat(str(as_of))
    start = end - dt.timedelta(days=days)
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    ts, ed = F.col("event_timestamp"), F.col("event_date")
    return raw.where(((ts >= lo) & (ts < hi))
                     | (ts.isNull() & (ed >= F.lit(start)) & (ed <= F.lit(end))))


def lookup_route_difficulty(shipments: DataFrame, routes: DataFrame) -> DataFrame:
    """Replace route_difficulty_index with the routes table's value for the exact
    directed (origin, destination); keep the record's own as source_difficulty.

    Unknown routes keep their row with a null difficulty.  The route table has
    one row per directed city pair, so it is joined as a broadcast dimension
    when small (AQE decides from its measured size otherwise).
    """
    r = routes.select(F.col("origin").alias("_o"), F.col("destination").alias("_d"),
                      F.col("route_difficulty_index").alias("_route_difficulty"))
    joined = shipments.join(
        r, (shipments["origin"] == r["_o"]) & (shipments["destination"] == r["_d"]), "left")
    cols = [F.col("_route_difficulty").alias("route_difficulty_index")
            if c == "route_difficulty_index" else F.col(c) for c in shipments.columns]
    return joined.select(*cols, shipments["route_difficulty_index"].alias("source_difficulty"))


def rule_flags(shipments: DataFrame, locations: DataFrame, routes: DataFrame) -> DataFrame:
    """Add one boolean column per validity rule (``rule_<name>``)."""
    # landed first, so that a hub's rows can be split even where a side is too large to broadcast
    cities = broadcast_if_small(locations.select(F.col("city").alias("_city")).distinct())
    pairs = broadcast_if_small(
        routes.select(F.col("origin").alias("_ro"), F.col("destination").alias("_rd")).distinct())
    df = (shipments
          .join(cities, shipments["origin"] == cities["_city"], "left")
          .join(pairs, (F.col("origin") == F.col("_ro")) & (F.col("destination") == F.col("_rd")), "left"))
    ts, ed = F.col("event_timestamp"), F.col("event_date")
    delay = F.col("delay_minutes")
    diff = F.col("route_difficulty_index")
    flags = {
        "missing_time": ts.isNull(),
        "date_mismatch": ts.isNotNull() & (ed.isNull() | (ed != ts.cast("date"))),
        "bad_truck": F.coalesce(~F.regexp_like(F.col("truck_id"), F.lit(TRUCK_ID_PATTERN)), F.lit(True)),
        "unknown_origin": F.col("_city").isNull(),
        "unknown_route": F.col("_ro").isNull(),
        "bad_difficulty": diff.isNull() | (diff < 1) | (diff > 5),
        "bad_delay": delay.isNull() | (delay < 0) | (delay > MAX_DELAY_MINUTES),
    }
    for name in RULES:
        df = df.withColumn(f"rule_{name}", flags[name])
    return df.drop("_city", "_ro", "_rd")


def with_reasons(flagged: DataFrame) -> DataFrame:
    """Collapse the rule flags into ``reasons``: sorted names of the broken rules."""
    reasons = F.array_compact(F.array(*[F.when(F.col(f"rule_{r}"), F.lit(r)) for r in sorted(RULES)]))
    return flagged.withColumn("reasons", reasons).drop(*[f"rule_{r}" for r in RULES])


def quarantine_split(shipments: DataFrame, locations: DataFrame, routes: DataFrame
                     ) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with reasons, clean rows) of the landed records.

    The records with their reasons are landed once, as both parts read them."""
    tagged = with_reasons(rule_flags(shipments, locations, routes)).checkpoint(eager=True)
    bad = tagged.where(F.size("reasons") > 0)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, clean


def merge_current_shipments(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a landed batch into the stored current-version table by record key.

    Versions are ranked by ingested_at and the tie-break columns, so the result
    is independent of batch order: an older version landing later never wins,
    and reapplying a batch changes nothing."""
    combined = batch if stored is None else stored.select(*SHIPMENT_COLUMNS).unionByName(
        batch.select(*SHIPMENT_COLUMNS))
    return current_shipments(combined)
