"""Warehouse targets for the published fact.

Two interchangeable targets share one small interface:

* :class:`JdbcWarehouse` -- a relational warehouse reached over JDBC
  (address and credentials from the caller).
* :class:`LakeWarehouse` -- tables kept as versioned Parquet datasets under a
  folder, for lakehouse deployments without a database.

Both support ``replace`` (drop, recreate and fill), ``read``,
``read_partitioned`` (parallel ranges of a numeric column) and ``merge``
(upsert by key following a version order).  Bookkeeping columns whose names
start with ``_`` are stored with a table but never returned by ``read``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.sources import datasets, jdbc
from shiprisk.sources.day_tables import DayPartitionedTable

HIDDEN_PREFIX = "_"
PENDING = "_pending"  # a newest version that can't be shown yet, but keeps older ones out


def _visible(df: DataFrame) -> DataFrame:
    """Without hidden columns, and without rows that are stored for later merges only."""
    if PENDING in df.columns:
        df = df.where(~F.coalesce(PENDING, F.lit(False)))
    return df.select(*[c for c in df.columns if not c.startswith(HIDDEN_PREFIX)])


def merge_versions(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                   order: Sequence[F.Column]) -> DataFrame:
    """Union stored rows with a batch and keep, per key, the row that sorts first by
    ``order`` (newest version first).  Rows equal in every column collapse to one,
    so reapplying a batch changes nothing.  Rows of a table that was loaded as a whole
    may lack the version columns; these are null there, the oldest version."""
    combined = batch if stored is None else stored.unionByName(batch, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (combined.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


class LakeWarehouse:
    """Warehouse tables as Parquet under ``root``.

    ``replace`` publishes a new version of the whole table.  The first merge by
    day after that stores the version per day, and later ones rewrite only the
    days that a batch touches.  The days belong to their version, so a further
    ``replace`` leaves them behind."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _base(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _days(self, name: str) -> DayPartitionedTable:
        version = datasets.current_version(self.spark, self._base(name)) or "unloaded"
        return DayPartitionedTable(self.spark, f"{self._base(name)}/by_day/{version}")

    def exists(self, name: str) -> bool:
        return (datasets.current_version(self.spark, self._base(name)) is not None
                or self._days(name).exists())

    def replace(self, name: str, df: DataFrame) -> None:
        datasets.publish(df, self._base(name), "parquet")

    def read_stored(self, name: str) -> DataFrame:
        by_day = self._days(name).read()
        if by_day is not None:
            return by_day
        return datasets.read_current(self.spark, self._base(name), "parquet")

    def read(self, name: str) -> DataFrame:
        return _visible(self.read_stored(name))

    def read_partitioned(self, name: str, column: str, lower: int, upper: int,
                         num_partitions: int) -> DataFrame:
        """The table as one scan per range of ``column``, the same ranges a JDBC
        partitioned read uses (nulls and values below the bounds in the first,
        values above them in the last), so every row appears exactly once
        whatever the bounds.  Each scan skips row groups outside its range, and
        Parquet splits keep a large range parallel; nothing is shuffled."""
        table = self.read(name)
        if column not in table.columns:
            raise ValueError(f"unknown partition column {column}")
        preds = jdbc.range_predicates(column, int(lower), int(upper), int(num_partitions))
        return reduce(DataFrame.union, [table.where(p) for p in preds])

    def merge(self, name: str, batch: DataFrame, keys: Sequence[str],
              order: Sequence[F.Column], day_col: str | None = None,
              loaded_day: F.Column | None = None, one_per_key: bool = False) -> None:
        """Upsert ``batch`` by ``keys`` keeping the row first in ``order``.

        With ``day_col`` (a hidden column that is a function of the key, such
        as the event day) the table is stored per day and only the days present
        in the batch are read and rewritten.  ``loaded_day`` gives that day for the
        rows of a table that was loaded without the hidden column.  With
        ``one_per_key`` the batch has one row for each key, and is stored as it is
        where its days are new."""
        if day_col is None:
            stored = self.read_stored(name) if self.exists(name) else None
            self.replace(name, merge_versions(stored, batch, keys, order))
            return
        batch = batch.checkpoint(eager=True)
        table = self._days(name)
        if not table.exists() and self.exists(name):
            self._store_by_day(table, self.read_stored(name), batch, day_col, loaded_day)
        # one row per touched day: bounded by the calendar
        days = [r[0] for r in batch.select(day_col).distinct().collect()]
        stored = table.read(days)
        if stored is None and one_per_key:
            table.rewrite_days(batch, days, day_col, landed=True)
        else:
            table.rewrite_days(merge_versions(stored, batch, keys, order), days, day_col)

    @staticmethod
    def _store_by_day(table: DayPartitionedTable, loaded: DataFrame, batch: DataFrame, day_col: str,
                      loaded_day: F.Column | None) -> None:
        if day_col not in loaded.columns:
            if loaded_day is None:
                raise ValueError(f"the loaded table has no column {day_col}; give loaded_day")
            loaded = loaded.withColumn(day_col, loaded_day)
        # all days have the columns of the batch, so they can be read together
        loaded = loaded.unionByName(batch.where(F.lit(False)), allowMissingColumns=True)
        days = [r[0] for r in loaded.select(day_col).distinct().collect()]
        table.rewrite_days(loaded, days, day_col)


class JdbcWarehouse:
    """Warehouse tables in a relational database reached over JDBC."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 batchsize: int = 10_000, num_partitions: int | None = None,
                 rename_sql: str = "ALTER TABLE {src} RENAME TO {dst}"):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.batchsize = batchsize
        self.num_partitions = num_partitions
        self.rename_sql = rename_sql

    def replace(self, name: str, df: DataFrame) -> None:
        """Load into a staging table, then swap it in with one transaction, so a failed
        load never leaves a partial table behind."""
        staging = f"{name}_staging_{uuid.uuid4().hex[:8]}"
        jdbc.jdbc_sink(df, self.url, staging, self.properties, self.batchsize,
                       self.num_partitions, mode="overwrite")
        jdbc.execute_statements(self.spark, self.url, self.properties, [
            f"DROP TABLE IF EXISTS {name}",
            self.rename_sql.format(src=staging, dst=name),
        ])

    def read_stored(self, name: str) -> DataFrame:
        return jdbc.jdbc_scan(self.spark, self.url, name, self.properties)

    def read(self, name: str) -> DataFrame:
        return _visible(self.read_stored(name))

    def read_partitioned(self, name: str, column: str, lower: int, upper: int,
                         num_partitions: int) -> DataFrame:
        return _visible(jdbc.jdbc_scan(self.spark, self.url, name, self.properties,
                                       column, lower, upper, num_partitions))

    def merge(self, name: str, batch: DataFrame, keys: Sequence[str],
              order: Sequence[F.Column]) -> None:
        # a read that fails must stop the merge, or the batch would replace the table
        stored = self.read_stored(name) if jdbc.table_exists(self.spark, self.url, self.properties, name) else None
        merged = merge_versions(stored, batch, keys, order)
        # the merged rows depend on the table being replaced: land them first
        merged = merged.checkpoint(eager=True)
        self.replace(name, merged)
