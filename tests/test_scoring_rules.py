"""Scoring rules on hand-written rows, including their edges."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiprisk.functions.scoring import delay_risk_score, is_delayed, risk_bucket, weather_severity


def _severity(spark, pairs):
    df = spark.createDataFrame(pairs, "rain double, wind double")
    return [r[0] for r in df.select(weather_severity("rain", "wind")).collect()]


def test_thresholds_are_strict(spark):
    assert _severity(spark, [(0.0, 15.0), (5.0, 25.0), (10.0, 40.0), (20.0, 60.0)]) == [1, 2, 3, 4]


def test_rain_alone_and_wind_alone(spark):
    assert _severity(spark, [(0.1, 0.0), (5.1, 0.0), (10.1, 0.0), (20.1, 0.0)]) == [2, 3, 4, 5]
    assert _severity(spark, [(0.0, 15.1), (0.0, 25.1), (0.0, 40.1), (0.0, 60.1)]) == [2, 3, 4, 5]


def test_nulls_and_nan(spark):
    assert _severity(spark, [(None, 70.0), (None, None), (math.nan, 0.0)]) == [5, 1, 5]


@settings(max_examples=25, deadline=None)
@given(st.floats(0, 50), st.floats(0, 50), st.floats(0, 30), st.floats(0, 30))
def test_severity_never_falls_when_weather_worsens(spark, rain, wind, more_rain, more_wind):
    low, high = _severity(spark, [(rain, wind), (rain + more_rain, wind + more_wind)])
    assert 1 <= low <= high <= 5


def test_risk_score_and_buckets(spark):
    rows = [(1, 1), (5, 1), (1, 5), (3, 4), (5, 5), (1, None)]
    df = spark.createDataFrame(rows, "sev int, diff int").select(
        delay_risk_score("sev", "diff").alias("s"))
    assert [r[0] for r in df.collect()] == [1.0, 1.8, 4.2, 3.8, 5.0, None]
    scores = spark.createDataFrame([(2.4,), (2.5,), (3.6,), (3.8,), (None,)], "s double")
    labels = [r[0] for r in scores.select(risk_bucket("s")).collect()]
    assert labels == ["1 - Low Risk", "2 - Medium Risk", "2 - Medium Risk", "3 - High Risk",
                      "3 - High Risk"]


def test_delayed_flag_is_never_null(spark):
    df = spark.createDataFrame([(15,), (16,), (None,)], "d int")
    assert [r[0] for r in df.select(is_delayed("d")).collect()] == [False, True, False]


def test_scores_stay_in_range(spark):
    df = spark.range(1, 6).crossJoin(spark.range(1, 6).withColumnRenamed("id", "d"))
    out = df.select(delay_risk_score(F.col("id"), F.col("d")).alias("s")).agg(F.min("s"), F.max("s")).first()
    assert out[0] == 1.0 and out[1] == 5.0
