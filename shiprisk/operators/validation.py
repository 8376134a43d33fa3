"""Score validation: risk labels, bucket statistics, correlations, the trend
line and its confidence band, and the search over score weightings.

Everything is a Spark aggregation; only single-row aggregates ever reach the
driver (the trend band needs the fitted line before it can sum residuals).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.scoring import (
    DEFAULT_RAIN_CUTS, DEFAULT_WIND_CUTS, RISK_CUTS, is_delayed, risk_bucket, weather_severity,
)
from shiprisk.operators.joins import broadcast_if_small
from shiprisk.functions.stats import moment_unless_constant, pearson, round_half_even
from shiprisk.session import work_root

SCORE_FEATURES = ("delay_risk_score", "weather_severity_score", "route_difficulty_index")
MATRIX_VARIABLES = ("delay_minutes", "delay_risk_score", "weather_severity_score",
                    "route_difficulty_index")
TARGET = "delay_minutes"

# Possible risk scores: 1.0 to 5.0 in steps of 0.2.
SCORE_GRID = tuple((10 + 2 * i) / 10 for i in range(21))

# Two-sided normal quantile of the 95% confidence band.
Z_95 = 1.96


def risk_labels(fact: DataFrame) -> DataFrame:
    """Fact rows plus ``risk_bucket`` and ``is_delayed``."""
    return (fact.withColumn("risk_bucket", risk_bucket("delay_risk_score"))
            .withColumn("is_delayed", is_delayed("delay_minutes")))


def bucket_stats(labels: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Per risk bucket (within the ``by`` groups): shipment_count (non-null ids),
    avg_delay_mins (non-null delays) and delayed_percentage (over all rows), the
    last two rounded half to even to 2 decimals.  Empty groups do not appear."""
    by_cols = [F.col(c) if isinstance(c, str) else c for c in by]
    return (labels.groupBy(*by_cols, "risk_bucket")
            .agg(F.count("shipment_id").alias("shipment_count"),
                 round_half_even(F.avg("delay_minutes"), 2).alias("avg_delay_mins"),
                 round_half_even(F.lit(100.0) * F.sum(F.col("is_delayed").cast("long"))
                                 / F.count(F.lit(1)), 2).alias("delayed_percentage")))


def _ranked(df: DataFrame, value: str, tie: str) -> DataFrame:
    # The ranked frame is a handful of aggregated rows, so an unpartitioned
    # window is bounded.
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def _long_form(one_row: DataFrame, items: Sequence[tuple[str, Column]], name: str,
               value_name: str) -> DataFrame:
    """Turn named single-row aggregates into rows (name, value) with ``inline``."""
    structs = [F.struct(F.lit(label).alias(name), expr.alias(value_name)) for label, expr in items]
    return one_row.select(F.inline(F.array(*structs)))


def feature_correlations(fact: DataFrame, features: Sequence[str] = SCORE_FEATURES,
                         target: str = TARGET, decimals: int = 3) -> DataFrame:
    """Pearson r of each feature with the target (pairwise non-null), rounded half
    to even, ranked highest first with nulls last and ties by name.  One scan."""
    aggs = [round_half_even(pearson(target, f), decimals).alias(f) for f in features]
    one = fact.agg(*aggs)
    long = _long_form(one, [(f, F.col(f)) for f in features], "feature", "correlation")
    return _ranked(long, "correlation", "feature").select("feature", "correlation", "rank")


def correlation_matrix(fact: DataFrame, variables: Sequence[str] = MATRIX_VARIABLES,
                       decimals: int = 3) -> DataFrame:
    """All ordered pairs (x, y) with the pair count n and the rounded Pearson r.

    Each unordered pair is aggregated once and mirrored, so the matrix is
    exactly symmetric."""
    aggs = []
    items = []
    for i, x in enumerate(variables):
        for y in variables[i:]:
            key = f"{x}__{y}"
            aggs.append(F.regr_count(F.col(y), F.col(x)).alias(f"n__{key}"))
            aggs.append(round_half_even(pearson(y, x), decimals).alias(f"r__{key}"))
    one = fact.agg(*aggs)
    for i, x in enumerate(variables):
        for y in variables[i:]:
            key = f"{x}__{y}"
            pair = F.struct(F.col(f"n__{key}").alias("n"), F.col(f"r__{key}").alias("correlation"))
            items.append(((x, y), pair))
            if x != y:
                items.append(((y, x), pair))
    structs = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), p.alias("p")) for (x, y), p in items]
    return (one.select(F.inline(F.array(*structs)))
            .select("x", "y", F.col("p.n").alias("n"), F.col("p.correlation").alias("correlation")))


def _fit_aggs(x: str, y: str) -> list[Column]:
    yc, xc = F.col(y), F.col(x)
    both = yc.isNotNull() & xc.isNotNull()
    return [F.regr_count(yc, xc).alias("n"),
            moment_unless_constant(F.regr_sxx(yc, xc), xc, both).alias("sxx"),
            moment_unless_constant(F.regr_syy(yc, xc), yc, both).alias("syy"), F.regr_sxy(yc, xc).alias("sxy"),
            F.regr_avgx(yc, xc).alias("avgx"), F.regr_avgy(yc, xc).alias("avgy")]


def _fit_columns() -> list[Column]:
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(defined, F.col("sxy") / F.col("sxx"))
    return [
        F.col("n"),
        slope.alias("slope"),
        F.when(defined, F.col("avgy") - F.col("sxy") / F.col("sxx") * F.col("avgx")).alias("intercept"),
        F.when(defined & (F.col("syy") > 0),
               F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
    ]


def trend_fit(df: DataFrame, x: str = "delay_risk_score", y: str = TARGET) -> DataFrame:
    """Least-squares line of y on x over rows where both are non-null.

    Exactly one row (n, slope, intercept, r2); the line is null when n < 2 or
    x is constant, r2 also when y is constant.  One scan, no rounding."""
    return df.agg(*_fit_aggs(x, y)).select(*_fit_columns())


def trend_band(df: DataFrame, x: str = "delay_risk_score", y: str = TARGET,
               grid: Sequence[float] = SCORE_GRID, z: float = Z_95) -> DataFrame:
    """Heteroskedasticity-consistent confidence band of the fitted line at each grid x.

    With residuals e, u = x - mean(x), S = sum u^2 and d = x0 - mean(x):
    var = sum e^2 / n^2 + 2 d sum(e^2 u) / (n S) + d^2 sum(e^2 u^2) / S^2.
    One scan: the records of one x have the same fitted value, so their number, mean
    and spread give both the line and the residual moments.
    """
    spark = df.sparkSession
    yc = F.col(y).cast("double")
    work_root(spark)
    points = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(F.col(x).cast("double").alias("x"))
              .agg(F.count("*").alias("n"), F.avg(yc).alias("y"), (F.var_pop(yc) * F.count("*")).alias("within"))
              .checkpoint(eager=True))
    n = F.col("n")
    total = points.agg(F.sum("n").alias("n"), F.count("*").alias("distinct"), (F.sum(n * F.col("x")) / F.sum("n")).alias("x"),
                       (F.sum(n * F.col("y")) / F.sum("n")).alias("y")).first()
    grid_df = _grid(spark, grid)
    if total["distinct"] < 2:
        return grid_df.select("x", *[F.lit(None).cast("double").alias(c)
                                     for c in ("fitted", "lower", "upper")])
    u, v = F.col("x") - F.lit(total["x"]), F.col("y") - F.lit(total["y"])
    s = points.agg(F.sum(n * u * u).alias("xx"), F.sum(n * u * v).alias("xy")).first()
    n_rows, mean_x, sxx = total["n"], total["x"], s["xx"]
    slope = s["xy"] / sxx
    intercept = total["y"] - slope * mean_x
    off = F.col("y") - F.lit(intercept) - F.lit(slope) * F.col("x")
    squares = F.col("within") + n * off * off
    m = points.agg(F.sum(squares).alias("see"), F.sum(squares * u).alias("seeu"),
                   F.sum(squares * u * u).alias("seeuu")).first()
    d = F.col("x") - F.lit(mean_x)
    var = (F.lit(m["see"] / (n_rows * n_rows)) + F.lit(2.0) * d * F.lit(m["seeu"] / (n_rows * sxx))
           + d * d * F.lit(m["seeuu"] / (sxx * sxx)))
    fitted = F.lit(intercept) + F.lit(slope) * F.col("x")
    half = F.lit(z) * F.sqrt(var)
    return grid_df.select("x", fitted.alias("fitted"), (fitted - half).alias("lower"),
                          (fitted + half).alias("upper"))


def _grid(spark, grid: Sequence[float]) -> DataFrame:
    """The grid points as a one-column frame of literals (built on the JVM side)."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(float(g)) for g in grid])).alias("x"))


def scatter_density(df: DataFrame, x: str = "delay_risk_score", y: str = TARGET) -> DataFrame:
    """Rows per distinct (x, y) point among rows where both are non-null."""
    return (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(x, y).agg(F.count(F.lit(1)).alias("n")))


def severity_difficulty_moments(fact: DataFrame, target: str = TARGET) -> DataFrame:
    """Sufficient statistics of the target per (severity, difficulty) pair.

    One hash aggregation with map-side combine; the result has one row per
    distinct feature pair, a size bounded by the score levels, not the data.
    Every score that is a function of severity and difficulty can be
    correlated with the target from these rows alone.
    """
    return (fact.where(F.col("weather_severity_score").isNotNull()
                       & F.col("route_difficulty_index").isNotNull()
                       & F.col(target).isNotNull())
            .groupBy("weather_severity_score", "route_difficulty_index")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("mean_y"),
                 (F.var_pop(target) * F.count(F.lit(1))).alias("m2")))


def weighting_correlations(moments: DataFrame, steps: int) -> DataFrame:
    """Pearson r of delay with score_w = round(w sev + (1 - w) diff, 2) for
    w = k / steps, k = 0..steps, from the per-pair moments.

    Within a pair the score is constant, so with N = sum n and overall mean y:
    S_sy = sum n s (mean_y - y), S_ss = sum n s^2 - (sum n s)^2 / N and
    S_yy = sum m2 + sum n (mean_y - y)^2.
    """
    all_rows = Window.partitionBy()
    ybar = F.sum(F.col("n") * F.col("mean_y")).over(all_rows) / F.sum("n").over(all_rows)
    base = moments.select("*", (F.col("mean_y") - ybar).alias("dy"),
                          F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("k"))
    w = F.col("k").cast("double") / F.lit(float(steps))
    m = base.select("*", w.alias("weather_weight"), (F.lit(1.0) - w).alias("route_weight"),
                    F.round(w * F.col("weather_severity_score")
                            + (F.lit(1.0) - w) * F.col("route_difficulty_index"), 2).alias("s"))
    agg = m.groupBy("k", "weather_weight", "route_weight").agg(
        F.sum("n").alias("N"),
        F.sum(F.col("n") * F.col("s")).alias("sum_s"),
        F.sum(F.col("n") * F.col("s") * F.col("s")).alias("sum_ss"),
        F.sum(F.col("n") * F.col("s") * F.col("dy")).alias("s_sy"),
        (F.sum("m2") + F.sum(F.col("n") * F.col("dy") * F.col("dy"))).alias("s_yy"))
    s_ss = F.col("sum_ss") - F.col("sum_s") * F.col("sum_s") / F.col("N")
    # a constant score has S_ss of rounding-noise size only; treat it as zero
    s_ss = F.when(s_ss > F.lit(1e-9) * F.col("sum_ss"), s_ss).otherwise(F.lit(0.0))
    denom = F.sqrt(s_ss * F.col("s_yy"))
    r = F.when((F.col("N") >= 2) & (denom > 0), F.col("s_sy") / denom)
    # every weighting has its row, also when no shipment is scored
    every = moments.sparkSession.range(steps + 1).select(F.col("id").cast("int").alias("k"))
    weight = F.col("k").cast("double") / F.lit(float(steps))
    return every.join(agg.select("k", r.alias("correlation")), "k", "left").select(
        "k", weight.alias("weather_weight"), (F.lit(1.0) - weight).alias("route_weight"), "correlation")


def weight_sweep(fact: DataFrame, steps: int = 10, decimals: int = 3) -> DataFrame:
    """Rank weightings w = 0, 1/steps, ..., 1 by the rounded correlation of their
    score with delay; ties by the smaller weather weight."""
    corr = weighting_correlations(severity_difficulty_moments(fact), steps)
    rounded = corr.select("weather_weight", "route_weight",
                          round_half_even("correlation", decimals).alias("correlation"))
    return _ranked(rounded, "correlation", "weather_weight").select(
        "weather_weight", "route_weight", "correlation", "rank")


def weight_optimization(fact: DataFrame, steps: int = 100, baseline_weight: float = 0.2,
                        significant_digits: int = 12) -> DataFrame:
    """The weather weight whose score correlates best with delay (values equal to
    ``significant_digits`` count as ties, the smaller weight wins), with its
    correlation and the correlation of the baseline weighting.  One row."""
    corr = weighting_correlations(severity_difficulty_moments(fact), steps)
    mag = F.floor(F.log10(F.abs(F.col("correlation"))))
    key = F.when(F.col("correlation") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("correlation") / F.pow(F.lit(10.0), mag), significant_digits - 1)
        * F.pow(F.lit(10.0), mag))
    base_k = int(round(baseline_weight * steps))
    best = (corr.where(F.col("correlation").isNotNull())
            .withColumn("_key", key)
            .agg(F.min_by(F.struct("weather_weight", "route_weight", "correlation"),
                          F.struct(-F.col("_key"), F.col("weather_weight"))).alias("best"),
                 F.max(F.when(F.col("k") == base_k, F.col("correlation"))).alias("baseline")))
    return best.select(F.col("best.weather_weight").alias("weather_weight"),
                       F.col("best.route_weight").alias("route_weight"),
                       F.col("best.correlation").alias("correlation"),
                       F.col("baseline").alias("baseline_correlation"))


def validation_report(fact: DataFrame) -> DataFrame:
    """Bucket statistics, feature correlations and the trend fit in long form
    (section, item, metric, value)."""
    labels = risk_labels(fact)
    buckets = bucket_stats(labels)
    b = buckets.select(F.lit("bucket").alias("section"), F.col("risk_bucket").alias("item"),
                       F.inline(F.array(
                           F.struct(F.lit("shipment_count").alias("metric"),
                                    F.col("shipment_count").cast("double").alias("value")),
                           F.struct(F.lit("avg_delay_mins").alias("metric"),
                                    F.col("avg_delay_mins").alias("value")),
                           F.struct(F.lit("delayed_percentage").alias("metric"),
                                    F.col("delayed_percentage").alias("value")))))
    c = feature_correlations(fact).select(F.lit("correlation").alias("section"),
                                          F.col("feature").alias("item"),
                                          F.lit("r").alias("metric"),
                                          F.col("correlation").alias("value"))
    t = trend_fit(fact).select(F.lit("trend").alias("section"), F.lit("delay_risk_score").alias("item"),
                               F.inline(F.array(*[
                                   F.struct(F.lit(name).alias("metric"),
                                            F.col(name).cast("double").alias("value"))
                                   for name in ("n", "slope", "intercept", "r2")])))
    return b.unionByName(c).unionByName(t)


def _replicate_fit(seed: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        b = int(pdf["b"].iloc[0])
        pts = pdf.sort_values(["px", "py"], kind="mergesort")
        rng = np.random.default_rng([seed, b])
        w = rng.poisson(pts["n"].to_numpy(dtype="float64")).astype("float64")
        x, y = pts["px"].to_numpy(), pts["py"].to_numpy()
        sw = w.sum()
        if sw < 2:
            return pd.DataFrame({"b": [b], "slope": [np.nan], "intercept": [np.nan]})
        mx, my = (w * x).sum() / sw, (w * y).sum() / sw
        sxx = (w * (x - mx) ** 2).sum()
        if sxx <= 0:
            return pd.DataFrame({"b": [b], "slope": [np.nan], "intercept": [np.nan]})
        slope = (w * (x - mx) * (y - my)).sum() / sxx
        return pd.DataFrame({"b": [b], "slope": [slope], "intercept": [my - slope * mx]})
    return fit


def trend_band_bootstrap(df: DataFrame, x: str = "delay_risk_score", y: str = TARGET,
                         grid: Sequence[float] = SCORE_GRID, n_boot: int = 1000,
                         level: float = 0.95, seed: int = 0) -> DataFrame:
    """Bootstrap confidence band of the least-squares line, as regression plots draw
    by default: refit on ``n_boot`` resamples and take the percentile band of
    the fitted values at each grid x.

    Resampling uses the Poisson bootstrap on the distinct (x, y) points: a point
    seen n times gets weight Poisson(n) in each replicate, the same distribution
    as resampling rows, without replicating any row.  Each replicate is one
    group (its rows are the distinct points, a number bounded by the score
    levels and delay values), fitted with weights drawn from a generator seeded
    by (seed, replicate), so the band does not depend on partitioning.  The band
    is the exact percentile of the replicate lines at each grid x."""
    spark = df.sparkSession
    points = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
              .groupBy(F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py"))
              .agg(F.count(F.lit(1)).alias("n")))
    reps = points.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_boot - 1))).alias("b"))
    fits = (reps.groupBy("b").applyInPandas(_replicate_fit(seed), "b long, slope double, intercept double")
            .where(~F.isnan("slope")))
    grid_df = _grid(spark, grid)
    curves = fits.select("b", "slope", "intercept",
                         F.explode(F.array(*[F.lit(float(g)) for g in grid])).alias("x"))
    alpha = (1.0 - level) / 2.0
    band = (curves.groupBy("x")
            .agg(F.percentile(F.col("intercept") + F.col("slope") * F.col("x"),
                              F.array(F.lit(alpha), F.lit(1.0 - alpha))).alias("q")))
    fit = trend_fit(df, x, y).select(F.col("slope").alias("_b"), F.col("intercept").alias("_a")).first()
    fitted_col = (F.lit(fit["_a"]) + F.lit(fit["_b"]) * F.col("x")) if fit["_b"] is not None \
        else F.lit(None).cast("double")
    return (grid_df.join(band, "x", "left")
            .select("x", fitted_col.alias("fitted"), F.col("q")[0].alias("lower"),
                    F.col("q")[1].alias("upper")))


THRESHOLD_SCALES = (0.5, 0.75, 1.0, 1.25, 1.5)


def severity_threshold_sweep(shipments: DataFrame, weather: DataFrame,
                             scales: Sequence[float] = THRESHOLD_SCALES, decimals: int = 3) -> DataFrame:
    """Correlation of delay with weather severity when both threshold sets are
    scaled by each factor, ranked highest first (nulls last, ties by the smaller
    scale); scale 1.0 is the severity in use.

    Every candidate severity is computed on the city-day side (one column per
    scale), which is joined to the shipments once; one aggregation then yields
    all correlations."""
    sev_cols = [weather_severity("precipitation_mm", "max_wind_kmh",
                                 [c * s for c in DEFAULT_RAIN_CUTS], [c * s for c in DEFAULT_WIND_CUTS])
                .alias(f"_sev{i}") for i, s in enumerate(scales)]
    side = broadcast_if_small(weather.select(F.col("city").alias("_w_city"), F.col("date").alias("_w_date"),
                                             *sev_cols))
    joined = shipments.join(side, (F.col("origin") == F.col("_w_city"))
                            & (F.col("event_date") == F.col("_w_date")))
    one = joined.agg(*[round_half_even(pearson(TARGET, f"_sev{i}"), decimals).alias(f"_r{i}")
                       for i in range(len(scales))])
    long = one.select(F.inline(F.array(*[F.struct(F.lit(float(s)).alias("scale"),
                                                  F.col(f"_r{i}").alias("correlation"))
                                         for i, s in enumerate(scales)])))
    return _ranked(long, "correlation", "scale").select("scale", "correlation", "rank")


def score_sums(fact: DataFrame, x: str = "delay_risk_score", y: str = TARGET) -> DataFrame:
    """Number of records, and exact sums of ``y`` and its square, for each score; null ones are left out."""
    value = F.col(y).cast("decimal(19,0)")
    return (fact.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(F.col(x).alias("x"))
            .agg(F.count("*").alias("n"), F.sum(value).alias("total"), F.sum(value * value).alias("squares")).orderBy("x"))


def best_cuts(scores: Sequence[float], n: Sequence[int], total: Sequence[int], squares: Sequence[int],
              current: Sequence[float], tie: float = 1e-9) -> tuple[float | None, ...]:
    """The two cuts of ascending scores into three buckets that explain most of the spread, with
    their share, and the share of the ``current`` cuts; all None if there is nothing to explain.

    Cuts in front of score i and j leave a share that is a sum over the buckets,
    each known from running sums.  For every first cut, all second ones are tried."""
    runs = [list(accumulate(map(int, v), initial=0)) for v in (n, total)]
    (*_, records), (*_, every) = runs
    spread = records * sum(map(int, squares)) - every * every  # times the records, so that it is exact
    if len(scores) < 3 or not spread:
        return (None,) * 4
    spread /= records
    count = np.array(runs[0], float)
    # deviations from the mean of all, so that no large numbers cancel out
    moved = np.array([float(t - c * Fraction(every, records)) for c, t in zip(*runs, strict=True)])

    def explained(a: int | np.ndarray, b: int | np.ndarray) -> np.ndarray:
        size, own = count[b] - count[a], moved[b] - moved[a]
        return np.divide(own * own, size, out=np.zeros(np.shape(size)), where=size > 0) / spread

    last = len(scores)
    rows = [explained(0, i) + explained(i, np.arange(i + 1, last)) + explained(np.arange(i + 1, last), last)
            for i in range(1, last - 1)]
    best = max(r.max() for r in rows)
    low = next(i for i, r in enumerate(rows) if r.max() >= best - tie)
    high = int(np.argmax(rows[low] >= best - tie))
    i, j = (int(np.searchsorted(scores, c)) for c in current)
    now = explained(0, i) + explained(i, j) + explained(j, last)
    return float(scores[low + 1]), float(scores[low + 2 + high]), float(rows[low][high]), float(now)


def risk_bucket_cuts(fact: DataFrame, current: Sequence[float] = RISK_CUTS) -> DataFrame:
    """The pair of score cuts whose low, medium and high buckets separate delays best.

    One row: ``low_cut``, ``high_cut``, ``explained_share`` (of the squared deviations
    of delays) and ``current_share``, that of the cuts in use.  Only the sums of
    each distinct score reach the driver; scores have two decimals, so these are few."""
    rows = score_sums(fact).collect()
    found = best_cuts(*([r[c] for r in rows] for c in ("x", "n", "total", "squares")), current)
    names = ("low_cut", "high_cut", "explained_share", "current_share")
    return fact.sparkSession.range(1).select(*[F.lit(v).cast("double").alias(c) for c, v in zip(names, found, strict=True)])
