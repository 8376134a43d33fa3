"""Statistical expressions that stay exact on empty, constant or tiny inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(value: str | Column, decimals: int) -> Column:
    """Round to ``decimals`` places with halves to even, as rint(10^k x v) / 10^k.

    Differs from ``F.round`` (half up) and from ``F.bround`` (decimal based):
    28.125 gives 28.12, matching binary floating point arithmetic.
    """
    scale = float(10 ** decimals)
    return F.rint(_col(value) * F.lit(scale)) / F.lit(scale)


def moment_unless_constant(moment: Column, value: Column, present: Column) -> Column:
    """``moment`` (a sum of squares or a variance) over the rows where ``present`` holds; 0 if
    ``value`` is the same in all of them.  Sums merged from several partitions
    leave rounding noise there, which no threshold tells from a small spread."""
    own = F.when(present, value)
    return F.when(F.min(own) < F.max(own), moment).otherwise(F.lit(0.0))


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Built from the ``regr_*`` central moments, which skip pairs with a null
    side.  Null (never an error or NaN) when there are fewer than two pairs
    or either side is constant.
    """
    yc, xc = _col(y), _col(x)
    sxy = F.regr_sxy(yc, xc)
    both = yc.isNotNull() & xc.isNotNull()
    denom = F.sqrt(moment_unless_constant(F.regr_sxx(yc, xc), xc, both)
                   * moment_unless_constant(F.regr_syy(yc, xc), yc, both))
    return F.when(denom > F.lit(0.0), sxy / denom)

