"""Alerts for cities whose forecast turns severe, from the stream of arriving forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from shiprisk import schemas
from shiprisk.operators import weather as weather_ops
from shiprisk.streaming.shipments import as_instant

SEVERE = 4
ALERT_SCHEMA = ("forecast_id bigint, city string, fetched_at timestamp_ntz, date date, precipitation_mm double, "
                "max_wind_kmh double, weather_severity_score int, previous_severity int")
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RisingSeverity(StatefulProcessor):
    """Remembers the last severity forecast for the coming dates of a city, and reports when one rises to a severe level."""

    def __init__(self, severe: int) -> None:
        self.severe = severe

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "dates array<date>, levels array<int>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # the calls for one city since the last batch, two a day
        answers = pd.concat(list(rows)).sort_values(["fetched_at", "forecast_id", "day_index"])
        answers = answers.drop_duplicates(["forecast_id", "date"])
        dates, levels = self.last.get() if self.last.exists() else ([], [])
        by_date = pd.Series([*levels, *answers["weather_severity_score"]], dtype="Int32").groupby(
            [*dates, *answers["date"]])
        severity = answers["weather_severity_score"].astype("Int32")
        previous = pd.Series(by_date.shift(1).array[len(dates):], index=answers.index)

        # no forecast names a date once it is over
        today = answers["fetched_at"].iloc[-1].date()
        coming = {date: int(level) for date, level in by_date.last().items() if date >= today}
        self.last.update((list(coming), list(coming.values())))
        if coming:
            over = dt.datetime.combine(max(coming), dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
            self.handle.registerTimer(int(over.timestamp() * 1000))
        alerts = answers.assign(previous_severity=previous)[(severity >= self.severe) & (severity > previous.fillna(0))]
        if len(alerts):
            yield alerts.drop(columns=["day_index", "arrived"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = dt.datetime.fromtimestamp(expiredTimerInfo.getExpiryTimeInMs() / 1000, dt.timezone.utc).date()
        if self.last.exists() and all(date < now for date in self.last.get()[0]):
            self.last.clear()
        return iter(())

    def close(self) -> None:
        pass


def forecasts_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Forecasts as a stream, read with the declared schema."""
    options = {"pathGlobFilter": file_glob, "maxFilesPerTrigger": max_files_per_trigger}
    reader = spark.readStream.schema(schemas.WEATHER_FORECASTS)
    return reader.options(**{k: v for k, v in options.items() if v}).parquet(source_dir)


def weather_alerts(forecasts: DataFrame, severe: int = SEVERE) -> DataFrame:
    """One row for each forecast that raises the severity of today or tomorrow to ``severe`` or more.

    Forecasts have to arrive in the order of their time of arrival, in batches of
    any size.  A severity only counts as raised against the last forecast of the
    same city and date, or if there is none.  The state of a city holds the coming
    dates only, and is dropped once all of them have passed."""
    daily = weather_ops.with_severity(weather_ops.weather_ingest(forecasts.withColumnRenamed("forecast_id", "fetch_id")))
    today = F.col("fetched_at").cast("date")
    rows = daily.where(F.col("city").isNotNull() & F.col("date").between(today, F.date_add(today, 1))).select(
        F.col("fetch_id").alias("forecast_id"), "city", "fetched_at", "date", "precipitation_mm", "max_wind_kmh",
        "weather_severity_score", "day_index", as_instant("fetched_at").alias("arrived"))
    return rows.withWatermark("arrived", "1 day").groupBy("city").transformWithStateInPandas(
        RisingSeverity(severe), ALERT_SCHEMA, outputMode="append", timeMode="eventTime")


def alert_stream(forecasts: DataFrame, sink_dir: str, checkpoint: str, severe: int = SEVERE) -> StreamingQuery:
    """Append the alerts of all forecasts that have arrived to ``sink_dir``, each exactly once."""
    conf = forecasts.sparkSession.conf
    given = conf.get(PROVIDER, None)
    conf.set(PROVIDER, ROCKSDB)  # state with timers needs it; a query keeps the settings it was started with
    try:
        return (weather_alerts(forecasts, severe).writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink_dir))
    finally:
        if given is None:
            conf.unset(PROVIDER)
        else:
            conf.set(PROVIDER, given)
