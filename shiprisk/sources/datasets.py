"""Versioned datasets: replace a dataset's contents without deleting anything.

A dataset lives under a base folder.  Every write lands in a new folder
``<base>/versions/<version>`` and is committed by appending one line to the
commit log ``<base>/_commits`` only after the data write succeeded.  Readers
see the newest committed version, so

* a replacement is atomic: a failed or stopped write is never visible;
* a job may read the current version and publish the next one in the same run
  without overwriting the path it reads;
* reruns are idempotent: the visible contents depend only on the input.

Old versions stay in place for readers that are still scanning them;
retention is left to the storage's lifecycle rules.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def version_path(base: str, version: str) -> str:
    return f"{base.rstrip('/')}/versions/{version}"


def publish(df: DataFrame, base: str, fmt: str = "parquet",
            options: dict[str, str] | None = None,
            partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as the new current version of the dataset at ``base``."""
    version = _new_version()
    path = version_path(base, version)
    writer = df.write.format(fmt).mode("errorifexists")
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    append_lines(df.sparkSession, f"{base.rstrip('/')}/_commits", [version])
    return path


def append_lines(spark: SparkSession, path: str, values: Sequence[str]) -> None:
    """Append text lines to an append-only log folder in one small write.

    The rows are literals built on the JVM side, so no Python worker is needed."""
    rows = F.inline(F.array(*[F.struct(F.lit(v).alias("value")) for v in values]))
    spark.range(1).select(rows).coalesce(1).write.mode("append").text(path)


def current_version(spark: SparkSession, base: str) -> str | None:
    """Newest committed version id, or None when nothing was published yet."""
    try:
        row = spark.read.text(f"{base.rstrip('/')}/_commits").agg(F.max("value")).first()
    except AnalysisException:
        return None
    return row[0] if row else None


def current_path(spark: SparkSession, base: str) -> str | None:
    version = current_version(spark, base)
    return None if version is None else version_path(base, version)


def read_current(spark: SparkSession, base: str, fmt: str = "parquet",
                 schema: StructType | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Read the current version; raises when the dataset was never published."""
    path = current_path(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed version under {base}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def publish_if_nonempty(df: DataFrame, base: str, fmt: str = "parquet",
                        options: dict[str, str] | None = None,
                        partition_by: Sequence[str] | None = None) -> str | None:
    """Publish only when ``df`` has rows; an empty batch keeps the previous version.

    ``df`` should be materialised (read back, checkpointed) when computing it
    twice would be costly or have side effects.
    """
    if df.isEmpty():
        return None
    return publish(df, base, fmt, options, partition_by)
