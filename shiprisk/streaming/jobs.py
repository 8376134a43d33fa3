"""Streaming jobs over the raw tables folder: the shipments (or responses) file
is read as a stream and processed until all available input is consumed.

Each job takes a folder for its output and progress.  A later run with the same
folder goes on where the last one ended; without one, a run starts afresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shiprisk import schemas
from shiprisk.plans import inputs
from shiprisk.session import new_run_dir
from shiprisk.sources import tables
from shiprisk.streaming import alerts
from shiprisk.streaming import shipments as ss
from shiprisk.streaming import weather as sw


LATE_ROWS = T.StructType(schemas.SHIPMENTS.fields + [T.StructField("window_start", T.TimestampNTZType())])


def table_stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file name filter) to stream a raw table from.

    A table stored as a folder of part files is streamed from its folder; a
    table stored as one file is streamed from the enclosing folder, filtered to
    that file name (a stream source must be a folder)."""
    path = tables.table_path(tables_dir, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1]):
        return tables_dir, f"{name}.parquet"
    return path, None


def _shipments_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, name_filter = table_stream_location(spark, tables_dir, "shipments")
    return ss.landing_stream(spark, folder, file_glob=name_filter)


def streaming_shipments_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Land shipment records from the landing stream into bronze, exactly once."""
    run = folder or new_run_dir(spark, "streaming_ingest")
    ss.ingest_stream(_shipments_source(spark, tables_dir), f"{run}/bronze",
                     f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(schemas.SHIPMENTS).parquet(f"{run}/bronze")


def streaming_dedup_shipments(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """First landing of each record content from the stream."""
    run = folder or new_run_dir(spark, "streaming_dedup")
    ss.dedup_stream(_shipments_source(spark, tables_dir), f"{run}/dedup",
                    f"{run}/checkpoint").awaitTermination()
    return ss.read_deduplicated(spark, f"{run}/dedup")


def streaming_fact(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Score records as they land against the current weather; append to the fact."""
    run = folder or new_run_dir(spark, "streaming_fact")
    severity = inputs.weather_severity(spark, tables_dir).checkpoint(eager=True)
    ss.fact_stream(_shipments_source(spark, tables_dir), severity, f"{run}/fact",
                   f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(schemas.FACT).parquet(f"{run}/fact")


def _hourly_outputs(spark: SparkSession, tables_dir: str, run: str, more_to_come: bool) -> None:
    """Both outputs of the hourly stream.  With ``more_to_come``, hours that can still
    change stay open for the next run; otherwise all are closed at the end."""
    control = f"{run}/control"
    if more_to_come:
        spark.createDataFrame([], schemas.SHIPMENTS).write.mode("append").parquet(control)
    else:
        ss.end_of_input_marker(spark, control)
    clock = _shipments_source(spark, tables_dir).unionByName(ss.landing_stream(spark, control))
    hourly = ss.hourly_stream(_shipments_source(spark, tables_dir), clock, f"{run}/hourly",
                              f"{run}/checkpoint_hourly", ends=ss.landing_stream(spark, control))
    late = ss.late_rows_stream(_shipments_source(spark, tables_dir), f"{run}/late",
                               f"{run}/checkpoint_late")
    hourly.awaitTermination()
    late.awaitTermination()


def streaming_origin_hourly(spark: SparkSession, tables_dir: str, folder: str | None = None,
                            more_to_come: bool | None = None) -> DataFrame:
    """Hourly counts and delays per origin, tolerating two hours of late landing.

    A run in a given folder leaves the hours open that later landings can still
    change, unless ``more_to_come`` is False; a run of its own closes all."""
    run = folder or new_run_dir(spark, "streaming_hourly")
    _hourly_outputs(spark, tables_dir, run, folder is not None if more_to_come is None else more_to_come)
    return ss.read_batches(spark, f"{run}/hourly", ss.HOURLY_SCHEMA)


def streaming_late_rows(spark: SparkSession, tables_dir: str, folder: str | None = None,
                        more_to_come: bool | None = None) -> DataFrame:
    """Rows of the hourly stream that landed too late to count in their hour."""
    run = folder or new_run_dir(spark, "streaming_hourly")
    _hourly_outputs(spark, tables_dir, run, folder is not None if more_to_come is None else more_to_come)
    return spark.read.schema(LATE_ROWS).parquet(f"{run}/late")


def streaming_weather_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Current weather table maintained from the response stream."""
    run = folder or new_run_dir(spark, "streaming_weather")
    source, name_filter = table_stream_location(spark, tables_dir, "weather_responses")
    stream = sw.responses_stream(spark, source, file_glob=name_filter)
    sw.weather_upsert_stream(stream, run, f"{run}/checkpoint").awaitTermination()
    return sw.read_weather(spark, run)


def weather_alerts_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """An alert for each arriving forecast that raises today's or tomorrow's severity to 4 or more."""
    run = folder or new_run_dir(spark, "weather_alerts")
    source, name_filter = table_stream_location(spark, tables_dir, "weather_forecasts")
    alerts.alert_stream(alerts.forecasts_stream(spark, source, name_filter), f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(alerts.ALERT_SCHEMA).parquet(f"{run}/alerts")
