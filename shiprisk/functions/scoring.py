"""Scoring rules as column expressions.

All rules compile to CASE WHEN / arithmetic inside whole-stage codegen; no
Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rain (mm) and wind (km/h) thresholds for severity 2, 3, 4 and 5.  A day is
# graded by the highest level whose rain OR wind threshold it strictly exceeds.
DEFAULT_RAIN_CUTS = (0.0, 5.0, 10.0, 20.0)
DEFAULT_WIND_CUTS = (15.0, 25.0, 40.0, 60.0)

# Weights of the delay-risk score: weather severity and route difficulty.
WEATHER_WEIGHT = 0.2
ROUTE_WEIGHT = 0.8

# Risk buckets: a score below 2.5 is low, below 3.8 medium, anything else
# (3.8 itself and a missing score included) high.
RISK_CUTS = (2.5, 3.8)
RISK_LABELS = ("1 - Low Risk", "2 - Medium Risk", "3 - High Risk")

# A shipment is significantly delayed when it runs more than 15 minutes late.
DELAYED_MINUTES = 15


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weather_severity(rain: str | Column = "precipitation_mm",
                     wind: str | Column = "max_wind_kmh",
                     rain_cuts: Sequence[float] = DEFAULT_RAIN_CUTS,
                     wind_cuts: Sequence[float] = DEFAULT_WIND_CUTS) -> Column:
    """Severity 1 (calm) to len(cuts) + 1 (severe) from rain and wind.

    Comparisons are strict and the highest level wins.  A null measurement
    never matches, so the other one decides and two nulls give 1.  NaN
    compares above every number in Spark, so it grades as the top level.
    """
    if len(rain_cuts) != len(wind_cuts):
        raise ValueError("rain_cuts and wind_cuts must have the same length")
    rain_c, wind_c = _col(rain), _col(wind)
    levels = list(zip(rain_cuts, wind_cuts))
    expr = None
    for level in range(len(levels), 0, -1):
        r_cut, w_cut = levels[level - 1]
        cond = (rain_c > F.lit(float(r_cut))) | (wind_c > F.lit(float(w_cut)))
        expr = F.when(cond, F.lit(level + 1)) if expr is None else expr.when(cond, F.lit(level + 1))
    return expr.otherwise(F.lit(1))


def delay_risk_score(severity: str | Column = "weather_severity_score",
                     difficulty: str | Column = "route_difficulty_index",
                     weather_weight: float = WEATHER_WEIGHT,
                     route_weight: float = ROUTE_WEIGHT,
                     scale: int = 2) -> Column:
    """Weighted sum of severity and difficulty, rounded half up to ``scale`` decimals."""
    raw = F.lit(float(weather_weight)) * _col(severity) + F.lit(float(route_weight)) * _col(difficulty)
    return F.round(raw, scale)


def risk_bucket(score: str | Column = "delay_risk_score",
                cuts: Sequence[float] = RISK_CUTS,
                labels: Sequence[str] = RISK_LABELS) -> Column:
    """Label a score by the first cut it falls below; the last label takes the rest."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("labels must have one more entry than cuts")
    s = _col(score)
    expr = F.when(s < F.lit(float(cuts[0])), F.lit(labels[0]))
    for cut, label in zip(cuts[1:], labels[1:-1]):
        expr = expr.when(s < F.lit(float(cut)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def is_delayed(delay: str | Column = "delay_minutes", minutes: int = DELAYED_MINUTES) -> Column:
    """True when the delay exceeds ``minutes``; a missing delay is False, never null."""
    return F.coalesce(_col(delay) > F.lit(minutes), F.lit(False))
