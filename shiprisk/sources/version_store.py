"""Tables that only grow: every batch is a small write of its own, and reads pick what counts.

A batch lands in a new folder, and one line in a log makes it part of the table;
nothing that is stored is ever rewritten.  :meth:`VersionStore.compact` writes
the rows of many folders together and logs that they stand for these.  A write
that was cut short is in no log line and never read; a batch that is in the log
is not written again, so a load can be stopped and repeated at any point.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiprisk.sources import datasets


class VersionStore:
    """Versions of records under ``root``.

    ``keys`` name a record, and ``newest_first`` orders its versions; it has to
    tell apart all rows that differ in anything that matters."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str],
                 newest_first: Sequence[Column]) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.newest_first = list(keys), list(newest_first)

    def _log(self) -> list[dict]:
        """One entry for each write: its folder, the batches in it and the folders that it replaces."""
        try:
            return [json.loads(r.value) for r in self.spark.read.text(f"{self.root}/_log").collect()]
        except AnalysisException:
            return []

    def batches(self) -> set[str]:
        """Names of the batches that are part of the table."""
        return {name for entry in self._log() for name in entry["batches"]}

    def folders(self) -> list[str]:
        log = self._log()
        replaced = {old for entry in log for old in entry["replaces"]}
        return sorted(entry["folder"] for entry in log if entry["folder"] not in replaced)

    def _write(self, rows: DataFrame, batches: Sequence[str], replaces: Sequence[str] = ()) -> None:
        folder = uuid.uuid4().hex
        # sorted by key, so that readers can skip files and row groups
        rows.select(*self.schema.names).sortWithinPartitions(*self.keys).write.parquet(f"{self.root}/data/{folder}")
        datasets.append_lines(self.spark, f"{self.root}/_log", [json.dumps(
            {"folder": folder, "batches": sorted(batches), "replaces": sorted(replaces)})])

    def append(self, rows: DataFrame, *batches: str) -> None:
        """Add the rows of one or several named batches, unless the table has them."""
        known = self.batches() & set(batches)
        if known and known != set(batches):
            raise ValueError(f"some of these batches are stored already: {sorted(known)}")
        if batches and not known:
            self._write(rows, batches)

    def compact(self) -> None:
        """Write the rows of all folders together; what reads return stays the same."""
        folders = self.folders()
        if len(folders) > 1:
            self._write(self.rows().distinct(), [], folders)

    def rows(self) -> DataFrame:
        """All stored rows as they came."""
        paths = [f"{self.root}/data/{f}" for f in self.folders()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        """The newest version of every record."""
        rank = F.row_number().over(Window.partitionBy(*self.keys).orderBy(*self.newest_first))
        return self.rows().withColumn("_rank", rank).where("_rank = 1").drop("_rank")

    def history(self, moment: str, until: str) -> DataFrame:
        """Every version of every record, with the ``moment`` of the next one in a column ``until``.

        Of versions with the same moment, only the one that counts remains."""
        one = F.row_number().over(Window.partitionBy(*self.keys, moment).orderBy(*self.newest_first))
        following = F.lead(moment).over(Window.partitionBy(*self.keys).orderBy(moment))
        return self.rows().withColumn("_rank", one).where("_rank = 1").drop("_rank").withColumn(until, following)

    def as_of(self, moment: str, time: Column) -> DataFrame:
        """The table as it was at a time: the newest version of each record that had landed."""
        rank = F.row_number().over(Window.partitionBy(*self.keys).orderBy(*self.newest_first))
        return self.rows().where(F.col(moment) <= time).withColumn("_rank", rank).where("_rank = 1").drop("_rank")
