"""Column expressions shared by the operators; all are Spark built-ins."""

from shiprisk.functions.scoring import (
    DEFAULT_RAIN_CUTS, DEFAULT_WIND_CUTS, RISK_CUTS, RISK_LABELS,
    delay_risk_score, is_delayed, risk_bucket, weather_severity,
)
from shiprisk.functions.stats import pearson, round_half_even
from shiprisk.functions.time import (
    iso_weekday, month_start, to_whole_second,
)

__all__ = [
    "DEFAULT_RAIN_CUTS", "DEFAULT_WIND_CUTS", "RISK_CUTS", "RISK_LABELS",
    "delay_risk_score", "is_delayed", "risk_bucket", "weather_severity",
    "pearson", "round_half_even", "iso_weekday", "month_start", "to_whole_second",
]
