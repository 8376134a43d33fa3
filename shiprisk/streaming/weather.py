"""Streaming maintenance of the current weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shiprisk import schemas
from shiprisk.operators import weather as weather_ops
from shiprisk.sources.version_store import VersionStore
from shiprisk.streaming.shipments import write_batch_once

DAILY = T.StructType([*schemas.WEATHER_BRONZE.fields, T.StructField("fetch_id", T.LongType()),
                      T.StructField("fetched_at", T.TimestampNTZType())])


def responses_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Weather responses as a stream, read with the declared schema."""
    reader = spark.readStream.schema(schemas.WEATHER_RESPONSES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def daily_versions(spark: SparkSession, out_dir: str) -> VersionStore:
    """Store of the daily rows of all responses, with one version of a city's day for each batch that brought it."""
    return VersionStore(spark, f"{out_dir}/weather", DAILY, ["city", "date"],
                        [F.desc("fetched_at"), F.desc("fetch_id")])


def upsert_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Classify one micro-batch of responses, land failures and quarantined
    responses, and append the newest good row of each city's day."""
    spark = batch.sparkSession
    classified = weather_ops.classify_responses(batch).checkpoint(eager=True)
    write_batch_once(weather_ops.fetch_failures(classified), f"{out_dir}/failures", batch_id)
    write_batch_once(weather_ops.quarantined_responses(classified), f"{out_dir}/quarantine", batch_id)
    newest = weather_ops.merge_latest_weather(None, weather_ops.flatten_daily(classified))
    daily_versions(spark, out_dir).append(newest, str(batch_id))


def weather_upsert_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Maintain the current weather table as responses arrive.

    Each micro-batch writes its own rows only; the latest fetch of each (city, date)
    is picked on reading, whatever the order of arrival.  A batch replayed after a
    restart changes nothing; progress is kept in the checkpoint."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_weather(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current weather table kept by :func:`weather_upsert_stream`."""
    return daily_versions(spark, out_dir).current()
