"""Size-checked broadcast of a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.session import work_root

# Largest side, in rows, that is broadcast to every executor.  A city-day
# weather table of 2 million rows is about 60 MB in memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Land ``df`` in the shared checkpoint folder, count it, and mark it for
    broadcast only when it has at most ``max_rows`` rows.

    Landing it first means the count and the join read the same materialised
    rows (and its lineage is cut).  A larger side is returned unmarked, so the
    join stays a sort-merge join whose skewed partitions AQE splits."""
    work_root(df.sparkSession)
    landed = df.checkpoint(eager=True)
    if landed.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(landed)
    return landed
