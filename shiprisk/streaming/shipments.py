"""Streaming jobs over the landing stream of shipment records."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiprisk import schemas
from shiprisk.operators import fact as fact_ops
from shiprisk.operators import shipments as ship_ops
from shiprisk.operators.quality import CONTENT_COLUMNS
from shiprisk.session import work_root
from shiprisk.sources import datasets
from shiprisk.sources.version_store import VersionStore

HOUR_MICROS = 3_600_000_000


def landing_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed shipment files as a stream, read with the declared schema."""
    reader = spark.readStream.schema(schemas.SHIPMENTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def as_instant(column: str) -> Column:
    """Map a zone-free timestamp column to the instant with the same wall clock in UTC.

    Event-time watermarks need ``timestamp``; this mapping is monotonic and
    independent of the session zone."""
    return F.timestamp_micros(
        F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)"))


def _file_sink(df: DataFrame, sink_dir: str, checkpoint: str, available_now: bool,
               name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink_dir)


def ingest_stream(stream: DataFrame, sink_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Normalise landed records and append them to the bronze table exactly once
    (file sink: a batch's files become visible only when its commit is logged)."""
    return _file_sink(ship_ops.normalize_shipments(stream), sink_dir, checkpoint, available_now)


def first_landings(spark: SparkSession, sink_dir: str) -> VersionStore:
    """Store of the first landing of each record content; sorted by day, so a few days are found quickly."""
    keys = ["event_date", *(c for c in CONTENT_COLUMNS if c != "event_date")]
    return VersionStore(spark, sink_dir, schemas.SHIPMENTS, keys, [F.asc("ingested_at")])


def dedup_batch(batch: DataFrame, batch_id: int, store: VersionStore) -> None:
    """Append a batch's first landings to the deduplicated table.

    Within the batch the earliest ingested_at of each record content wins (one
    hash aggregation; a record replayed many times collapses map-side).  Records
    stored by earlier batches are removed with a null-safe anti join.  A record and
    all its copies have the same event date, so only the batch's days are read."""
    if str(batch_id) in store.batches():
        return
    work_root(batch.sparkSession)
    firsts = (batch.groupBy(*CONTENT_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))
              .select(*schemas.SHIPMENT_COLUMNS)).checkpoint(eager=True)
    # one row per touched event date: bounded by the calendar
    days = [r[0] for r in firsts.select("event_date").distinct().collect()]
    if not days:
        return
    touched = F.col("event_date").isin([d for d in days if d is not None])
    stored = store.rows().where(touched | F.col("event_date").isNull() if None in days else touched)
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in CONTENT_COLUMNS])
    cond = [firsts[c].eqNullSafe(s[f"_s_{c}"]) for c in CONTENT_COLUMNS]
    store.append(firsts.join(s, cond, "left_anti"), str(batch_id))


def dedup_stream(stream: DataFrame, sink_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the first landing of each record content (all columns but ingested_at,
    nulls equal); replays and re-sends are dropped, corrections kept.

    Micro-batches arrive in landing order and are applied one after another by
    :func:`dedup_batch`, which only appends.  The result does not depend on batch
    sizes or on a batch being replayed after a restart.  Read it with
    :func:`read_deduplicated`."""
    store = first_landings(stream.sparkSession, sink_dir)
    normalized = ship_ops.normalize_shipments(stream)
    writer = (normalized.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: dedup_batch(df, batch_id, store)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_deduplicated(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The table kept by :func:`dedup_stream`."""
    return first_landings(spark, sink_dir).rows()


def fact_stream(stream: DataFrame, severity: DataFrame, sink_dir: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Score landing records against the current city-day severity (a static
    table; stream-static inner join) and append matched rows exactly once."""
    fact = fact_ops.build_fact(ship_ops.normalize_shipments(stream), severity)
    return _file_sink(fact, sink_dir, checkpoint, available_now)


def hour_start(ts: str | Column) -> Column:
    """Start of the clock hour of a zone-free timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.date_part(F.lit("SECOND"), c)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), seconds)


def with_hour_windows(stream: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Normalised rows with their hour window and whether they count in it: a row
    counts when it landed before its window end plus the allowed lateness."""
    rows = ship_ops.normalize_shipments(stream, keep_extra=True).where(
        F.col("event_timestamp").isNotNull() & F.col("origin").isNotNull())
    ws = hour_start("event_timestamp")
    close = ws + F.make_dt_interval(F.lit(0), F.lit(1 + lateness_hours))
    return (rows.withColumn("window_start", ws)
            .withColumn("_counts", F.col("ingested_at") < close)
            .withColumn("_close", close))


def untimed(records: DataFrame, moment: Column) -> DataFrame:
    """Rows that belong to no hour and only tell the time."""
    return records.select(F.lit(None).cast("string").alias("origin"), F.lit(None).cast("timestamp_ntz").alias("window_start"),
                          F.lit(None).cast("int").alias("delay_minutes"), moment.alias("_t"))


HOURLY_SCHEMA = ("origin string, window_start timestamp_ntz, window_end timestamp_ntz, "
                 "shipments long, delayed long, avg_delay double")


def hourly_stream(stream: DataFrame, clock: DataFrame, sink_dir: str, checkpoint: str,
                  lateness_hours: int = 2, available_now: bool = True, ends: DataFrame | None = None) -> StreamingQuery:
    """Hourly counts and delays per origin, each window emitted once after it can
    no longer change, then dropped from the state.

    Two inputs drive one native aggregation:

    * ``stream`` gives the rows that count (landed before their window end plus
      the allowed lateness), timed by their window's closing instant;
    * ``clock`` (the same landings, plus an end-of-input record) is timed by
      landing time.

    The query's watermark is the minimum of the two inputs' watermarks, i.e.
    the landing clock, so a window (keyed by its closing instant) is emitted
    in append mode as soon as landings pass its close, and its state dropped.

    ``ends`` has end-of-input records only.  They move the watermark of the first
    input too, which needs a row in every run, so hours close without new landings.
    """
    rows = with_hour_windows(stream, lateness_hours).where(F.col("_counts"))
    data = rows.select("origin", "window_start", "delay_minutes", as_instant("_close").alias("_t"))
    if ends is not None:
        data = data.unionByName(untimed(ends, as_instant("ingested_at")))
    data = data.withWatermark("_t", "0 seconds")
    # Clock ticks are cut down to the landing hour: the landing clock then only
    # ever lags (never emits early), and ticks form one short-lived group per
    # hour.  They pass through the aggregation and are dropped in the sink, so
    # no filter can be pushed below their watermark.
    ticks = untimed(clock.withColumn("_tick", hour_start("ingested_at")), as_instant("_tick")).withWatermark("_t", "0 seconds")
    d = F.col("delay_minutes")
    hourly = (data.unionByName(ticks)
              .groupBy("origin", "window_start", "_t")
              .agg(F.count(F.lit(1)).alias("shipments"),
                   F.count(F.when(d > 15, F.lit(1))).alias("delayed"),
                   F.avg(d).alias("avg_delay")))

    def land(batch: DataFrame, batch_id: int) -> None:
        out = batch.where(F.col("origin").isNotNull()).select(
            "origin", "window_start",
            (F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(1))).alias("window_end"),
            "shipments", "delayed", "avg_delay")
        write_batch_once(out, sink_dir, batch_id)

    writer = (hourly.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(land))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def landed_batches(spark: SparkSession, sink_dir: str) -> dict[str, str]:
    """Folder of each micro-batch that was written to its end, by batch number."""
    try:
        rows = spark.read.text(f"{sink_dir.rstrip('/')}/_commits").collect()  # one short line a batch
    except AnalysisException:
        return {}
    return dict(r.value.split(" ") for r in sorted(rows))


def write_batch_once(df: DataFrame, sink_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a folder of their own and log it when done.

    A batch replayed after a restart is left as it is if it was logged; one
    whose write was cut short is written again, and its first folder never read."""
    spark, base = df.sparkSession, sink_dir.rstrip("/")
    if str(batch_id) in landed_batches(spark, base):
        return
    folder = f"batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{base}/{folder}")
    datasets.append_lines(spark, f"{base}/_commits", [f"{batch_id} {folder}"])


def read_batches(spark: SparkSession, sink_dir: str, schema) -> DataFrame:
    """Rows landed by :func:`write_batch_once` under ``sink_dir``."""
    folders = sorted(landed_batches(spark, sink_dir).values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{sink_dir.rstrip('/')}/{f}" for f in folders])


END_OF_INPUT = "9999-12-31 00:00:00"


def end_of_input_marker(spark: SparkSession, control_dir: str) -> None:
    """Write the end-of-input record to a control folder read alongside the landing
    stream: it lands far in the future, so every open window closes and is
    emitted; it has no event time or origin, so it is never counted."""
    marker = spark.createDataFrame([("end-of-input",)], "shipment_id string").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("shipment_id", "ingested_at")
          else (F.col("shipment_id") if f.name == "shipment_id"
                else F.lit(END_OF_INPUT).cast("timestamp_ntz").alias("ingested_at"))
          for f in schemas.SHIPMENTS.fields])
    marker.coalesce(1).write.mode("append").parquet(control_dir)


def late_rows_stream(stream: DataFrame, sink_dir: str, checkpoint: str,
                     lateness_hours: int = 2, available_now: bool = True) -> StreamingQuery:
    """Side output of the hourly stream: rows that landed too late for their hour,
    with their window_start, appended to their own table."""
    late = (with_hour_windows(stream, lateness_hours).where(~F.col("_counts"))
            .select(*schemas.SHIPMENT_COLUMNS, "window_start"))
    return _file_sink(late, sink_dir, checkpoint, available_now)
