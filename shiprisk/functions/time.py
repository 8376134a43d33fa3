"""Zone-free time helpers for ``timestamp_ntz`` columns.

``date_trunc`` and ``date_format`` go through the session time zone and can
shift a wall-clock time that falls in a daylight-saving gap.  These helpers
use interval arithmetic and field extraction on ``timestamp_ntz`` only, so the
result never depends on the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_whole_second(ts: str | Column) -> Column:
    """Drop the fraction of a second (never rounds up, also before 1970)."""
    t = _col(ts)
    seconds = F.date_part(F.lit("SECOND"), t)
    fraction = seconds - F.floor(seconds)
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a date or zone-free timestamp."""
    return F.trunc(_col(ts).cast("date"), "MM")


def iso_weekday(ts: str | Column) -> Column:
    """ISO day of the week, 1 = Monday to 7 = Sunday."""
    return F.extract(F.lit("DAYOFWEEK_ISO"), _col(ts)).cast("int")
