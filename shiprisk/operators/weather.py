"""Weather responses -> daily city weather.

A good response (status 200) carries a JSON object whose ``daily`` object
holds ``time`` (ISO dates) and three metric arrays by position.  Responses are
parsed once into a VARIANT with ``try_parse_json`` (no exception for bad text),
classified, and flattened with ``posexplode`` -- all JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.scoring import weather_severity


# Metric arrays under ``daily`` and the column each one becomes.
DAILY_METRICS = (
    ("precipitation_sum", "precipitation_mm"),
    ("wind_speed_10m_max", "max_wind_kmh"),
    ("temperature_2m_max", "max_temp_c"),
)

# Verdicts of a response, in the order they are tested.
VERDICTS = ("failed_status", "not_json", "no_days", "missing_metric", "short_metric", "ok")
MALFORMED_VERDICTS = ("not_json", "missing_metric", "short_metric")

_PARSED = "_json"


def _daily_array(field: str, element_type: str) -> Column:
    return F.try_variant_get(F.col(_PARSED), f"$.daily.{field}", f"array<{element_type}>")


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` computed exactly once per row.

    The values pass through a one-element ``inline`` generator, so later
    filters on them are not pushed below it: without this boundary Catalyst
    substitutes the expressions into every predicate that uses them and an
    expensive parse would run once per reference."""
    keep = [F.col(c) for c in df.columns]
    packed = F.array(F.struct(*keep, *[expr.alias(name) for name, expr in columns.items()]))
    return df.select(F.inline(packed))


def classify_responses(responses: DataFrame, body: str = "body", status: str = "status") -> DataFrame:
    """Add ``verdict``, ``n_days`` and the parsed arrays (``_time`` and one
    ``_<metric>`` array per metric) to every response.

    verdict is the first that applies: failed_status (status null or not 200),
    not_json (body null or not a JSON object), no_days (no ``daily.time`` or an
    empty one), missing_metric (a metric absent or null), short_metric (a
    metric shorter than ``time``), else ok.  n_days is the length of ``time``
    for ok responses and 0 otherwise.  Each body is parsed once.
    """
    ok_status = F.col(status).eqNullSafe(200)
    is_object = F.regexp_like(F.col(body), F.lit(r"^\s*\{"))
    df = _once(responses,
               _ok=ok_status,
               **{_PARSED: F.when(ok_status & is_object, F.try_parse_json(F.col(body)))})
    arrays = {"_time": _daily_array("time", "string")}
    for field, _ in DAILY_METRICS:
        arrays[f"_{field}"] = _daily_array(field, "double")
    df = _once(df, **arrays)
    n_time = F.size(F.col("_time"))
    missing = None
    short = None
    for field, _ in DAILY_METRICS:
        arr = F.col(f"_{field}")
        m = arr.isNull()
        s = F.size(arr) < n_time
        missing = m if missing is None else (missing | m)
        short = s if short is None else (short | s)
    verdict = (F.when(~F.col("_ok"), F.lit("failed_status"))
               .when(F.col(_PARSED).isNull(), F.lit("not_json"))
               .when(F.col("_time").isNull() | (n_time == 0), F.lit("no_days"))
               .when(missing, F.lit("missing_metric"))
               .when(short, F.lit("short_metric"))
               .otherwise(F.lit("ok")))
    keep = [c for c in df.columns if c not in (_PARSED, "_ok")]
    return df.select(*keep, verdict.alias("verdict"),
                     F.when(verdict == "ok", n_time).otherwise(F.lit(0)).alias("n_days"))


def response_verdicts(responses: DataFrame) -> DataFrame:
    """One row per response: fetch_id, city, fetched_at, status, verdict, n_days."""
    return (classify_responses(responses)
            .select("fetch_id", "city", "fetched_at", "status", "verdict", "n_days"))


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Calls whose status is not exactly 200 (a null status is a failed connection)."""
    return (responses.where(~F.col("status").eqNullSafe(200))
            .select("fetch_id", "city", "fetched_at", "status"))


def split_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, failed): status exactly 200, and every other status (null included)
    with its city and status.  The two filters are complementary, so every
    response lands on exactly one side."""
    ok = F.col("status").eqNullSafe(200)
    return responses.where(ok), responses.where(~ok).select("fetch_id", "city", "fetched_at", "status")


def fill_missing_measurements(weather: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace null rain, wind and temperature with ``value`` (a day without
    readings then grades as calm)."""
    out = weather
    for _, name in DAILY_METRICS:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(float(value))))
    return out


def quarantined_responses(classified: DataFrame) -> DataFrame:
    """Status-200 responses that cannot be flattened, with the reason."""
    return (classified.where(F.col("verdict").isin(*MALFORMED_VERDICTS))
            .select("fetch_id", "city", "fetched_at", "status", F.col("verdict").alias("reason")))


def flatten_daily(classified: DataFrame, fill_value: float | None = 0.0) -> DataFrame:
    """One row per ok response and position of ``time``.

    Elements past the end of ``time`` are ignored.  A null measurement becomes
    ``fill_value`` (0.0, also for temperature; None keeps nulls).
    """
    ok = classified.where(F.col("verdict") == "ok")
    exploded = ok.select(
        "fetch_id", "city", "fetched_at",
        *[F.col(f"_{field}") for field, _ in DAILY_METRICS],
        F.posexplode(F.col("_time")).alias("day_index", "_day"),
    )
    cols = [
        F.col("fetch_id"), F.col("city"), F.col("fetched_at"),
        F.col("day_index").cast("int").alias("day_index"),
        F.try_to_date(F.col("_day")).alias("date"),
    ]
    for field, name in DAILY_METRICS:
        value = F.get(F.col(f"_{field}"), F.col("day_index"))
        if fill_value is not None:
            value = F.coalesce(value, F.lit(float(fill_value)))
        cols.append(value.alias(name))
    return exploded.select(*cols)


def weather_ingest(responses: DataFrame, fill_value: float | None = 0.0) -> DataFrame:
    """Flatten raw responses into daily rows (fetch_id, day_index key)."""
    return flatten_daily(classify_responses(responses), fill_value)


def latest_weather(daily: DataFrame) -> DataFrame:
    """One current row per (city, date): the latest fetched_at wins, then the larger
    fetch_id, then the lowest day_index within a response.

    The ``row_number() = 1`` filter lets Spark limit each group map-side before
    the shuffle, so a hot city-day never ships more than one row per task.
    """
    w = Window.partitionBy("city", "date").orderBy(
        F.col("fetched_at").desc_nulls_last(), F.col("fetch_id").desc_nulls_last(),
        F.col("day_index").asc_nulls_last())
    return (daily.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("city", "date", "precipitation_mm", "max_wind_kmh", "max_temp_c",
                    "fetch_id", "fetched_at"))


def with_severity(weather: DataFrame, **cuts) -> DataFrame:
    """Add ``weather_severity_score`` (1..5) to city-day weather."""
    return weather.withColumn("weather_severity_score",
                              weather_severity("precipitation_mm", "max_wind_kmh", **cuts))


def severity_daily(latest: DataFrame, **cuts) -> DataFrame:
    """city, date, precipitation_mm, max_wind_kmh, weather_severity_score per city-day."""
    return (with_severity(latest, **cuts)
            .select("city", "date", "precipitation_mm", "max_wind_kmh", "weather_severity_score"))


def merge_latest_weather(stored: DataFrame | None, batch_daily: DataFrame) -> DataFrame:
    """Merge a batch of flattened daily rows into a stored current-weather table.

    The winner per (city, date) depends only on (fetched_at, fetch_id,
    day_index), never on arrival order, so an older fetch landing late never
    replaces a newer one and reapplying a batch changes nothing.
    """
    cols = ["city", "date", "precipitation_mm", "max_wind_kmh", "max_temp_c", "fetch_id",
            "fetched_at", "day_index"]
    batch = batch_daily.select(*cols)
    if stored is None:
        combined = batch
    else:
        if "day_index" not in stored.columns:
            stored = stored.withColumn("day_index", F.lit(0))
        combined = stored.select(*cols).unionByName(batch)
    return latest_weather(combined)


def weather_request_urls(locations: DataFrame, base: str, past_days: int = 30,
                         forecast_days: int = 1, zone: str = "Africa/Casablanca") -> DataFrame:
    """One request address per location for daily rain sum, maximum wind and
    maximum temperature over the trailing window.

    Coordinates are written in plain decimal with four digits (never exponent
    form); a missing coordinate gives a null address."""
    lat, lon = F.col("lat"), F.col("lon")
    url = F.concat(
        F.lit(f"{base}?latitude="), F.format_string("%.4f", lat),
        F.lit("&longitude="), F.format_string("%.4f", lon),
        F.lit(f"&past_days={past_days}&forecast_days={forecast_days}"
              "&daily=precipitation_sum,wind_speed_10m_max,temperature_2m_max"
              f"&timezone={zone.replace('/', '%2F')}"))
    return locations.select("city", F.when(lat.isNotNull() & lon.isNotNull(), url).alias("url"))
