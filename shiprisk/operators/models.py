"""Delay models: least squares on severity and difficulty, a logistic model of
significant delay, and a time-split holdout check.

The linear fit needs only first and second central moments, so it is one
aggregation (with map-side combine) plus a closed-form 2x2 solve in column
expressions.  The logistic fit reduces the data to one row per distinct
(severity, difficulty) pair with its row and positive counts, then runs
Newton steps as small aggregations over that summary.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.scoring import is_delayed
from shiprisk.functions.stats import moment_unless_constant, pearson

X1, X2, Y = "weather_severity_score", "route_difficulty_index", "delay_minutes"

# Relative size of the feature covariance determinant below which the two
# features count as collinear (the least-squares solution is not unique).
COLLINEAR_TOLERANCE = 1e-10


def _complete(df: DataFrame, cols) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def _moment_aggs(x1: str, x2: str, y: str) -> list[Column]:
    return [F.count(F.lit(1)).alias("n"),
            F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
            *[moment_unless_constant(F.var_pop(c), F.col(c), F.lit(True)).alias(name)
              for c, name in ((x1, "s11"), (x2, "s22"), (y, "syy"))],
            F.covar_pop(x1, x2).alias("s12"), F.covar_pop(x1, y).alias("c1"),
            F.covar_pop(x2, y).alias("c2")]


def _solution_columns() -> list[Column]:
    s11, s22, s12 = F.col("s11"), F.col("s22"), F.col("s12")
    c1, c2 = F.col("c1"), F.col("c2")
    det = s11 * s22 - s12 * s12
    ok = ((F.col("n") >= 3) & (s11 > 0) & (s22 > 0) & (F.col("syy") > 0)
          & (det > F.lit(COLLINEAR_TOLERANCE) * s11 * s22))
    b1 = (s22 * c1 - s12 * c2) / det
    b2 = (s11 * c2 - s12 * c1) / det
    a = F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")
    r2 = (b1 * c1 + b2 * c2) / F.col("syy")
    return [F.col("n"), F.when(ok, a).alias("intercept"), F.when(ok, b1).alias("coef_severity"),
            F.when(ok, b2).alias("coef_difficulty"), F.when(ok, r2).alias("r2")]


def linear_model(df: DataFrame, x1: str = X1, x2: str = X2, y: str = Y) -> DataFrame:
    """Ordinary least squares y = intercept + b1 x1 + b2 x2 over complete rows.

    One row: n, intercept, coef_severity, coef_difficulty, r2; all but n are
    null when the solution is not unique or y is constant."""
    return _complete(df, (x1, x2, y)).agg(*_moment_aggs(x1, x2, y)).select(*_solution_columns())


def logistic_model(df: DataFrame, x1: str = X1, x2: str = X2, label: Column | None = None,
                   max_iter: int = 100, tol: float = 1e-10) -> DataFrame:
    """Unregularised maximum-likelihood logistic regression of a boolean label on
    two features; one row n, intercept, coef_severity, coef_difficulty, log_loss.

    All but n are null when no finite maximum exists: a single class, collinear
    features, or (quasi-)separation, which shows as Newton steps that do not
    converge.
    """
    spark = df.sparkSession
    lab = label if label is not None else is_delayed(Y)
    grouped = (_complete(df, (x1, x2)).groupBy(F.col(x1).alias("x1"), F.col(x2).alias("x2"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum(lab.cast("long")).alias("pos"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        stats = grouped.agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"),
                            (F.sum(F.col("n") * F.col("x1")) / F.sum("n")).alias("m1"),
                            (F.sum(F.col("n") * F.col("x2")) / F.sum("n")).alias("m2")).first()
        n = int(stats["n"] or 0)
        result = {"n": n, "intercept": None, "coef_severity": None, "coef_difficulty": None,
                  "log_loss": None}
        if n > 0 and 0 < stats["pos"] < n:
            m1, m2 = stats["m1"], stats["m2"]
            cov = grouped.agg(
                F.sum(F.col("n") * (F.col("x1") - m1) * (F.col("x1") - m1)).alias("s11"),
                F.sum(F.col("n") * (F.col("x2") - m2) * (F.col("x2") - m2)).alias("s22"),
                F.sum(F.col("n") * (F.col("x1") - m1) * (F.col("x2") - m2)).alias("s12")).first()
            s11, s22, s12 = cov["s11"], cov["s22"], cov["s12"]
            if s11 > 0 and s22 > 0 and s11 * s22 - s12 * s12 > COLLINEAR_TOLERANCE * s11 * s22:
                beta = _newton(grouped, max_iter, tol)
                if beta is not None:
                    loss = _log_loss(grouped, beta, n)
                    result.update(intercept=float(beta[0]), coef_severity=float(beta[1]),
                                  coef_difficulty=float(beta[2]), log_loss=loss)
    finally:
        grouped.unpersist()
    return spark.createDataFrame(
        [(result["n"], result["intercept"], result["coef_severity"], result["coef_difficulty"],
          result["log_loss"])],
        "n bigint, intercept double, coef_severity double, coef_difficulty double, log_loss double")


def _eta(beta) -> Column:
    return F.lit(float(beta[0])) + F.lit(float(beta[1])) * F.col("x1") + F.lit(float(beta[2])) * F.col("x2")


def _newton(grouped: DataFrame, max_iter: int, tol: float):
    beta = np.zeros(3)
    for _ in range(max_iter):
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-_eta(beta)))
        w = F.col("n") * p * (F.lit(1.0) - p)
        r = F.col("pos") - F.col("n") * p
        x1, x2 = F.col("x1"), F.col("x2")
        g = grouped.agg(
            F.sum(r).alias("g0"), F.sum(r * x1).alias("g1"), F.sum(r * x2).alias("g2"),
            F.sum(w).alias("h00"), F.sum(w * x1).alias("h01"), F.sum(w * x2).alias("h02"),
            F.sum(w * x1 * x1).alias("h11"), F.sum(w * x1 * x2).alias("h12"),
            F.sum(w * x2 * x2).alias("h22")).first()
        grad = np.array([g["g0"], g["g1"], g["g2"]])
        hess = np.array([[g["h00"], g["h01"], g["h02"]],
                         [g["h01"], g["h11"], g["h12"]],
                         [g["h02"], g["h12"], g["h22"]]])
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            return None
        if not np.all(np.isfinite(step)):
            return None
        beta = beta + step
        if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(beta))):
            return beta if np.all(np.abs(beta) < 1e6) else None
    return None


def _log_loss(grouped: DataFrame, beta, n: int) -> float:
    eta = _eta(beta)
    # log(1 + e^eta) computed stably
    softplus = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))
    nll = grouped.agg(F.sum(F.col("n") * softplus - F.col("pos") * eta).alias("nll")).first()["nll"]
    return float(nll) / n if n else math.nan


def holdout_evaluation(df: DataFrame, split, ts: str = "event_timestamp",
                       x1: str = X1, x2: str = X2, y: str = Y) -> DataFrame:
    """Fit the linear model on rows before ``split`` and measure it on the rest.

    One row: n_train, n_test, rmse, mae, baseline_rmse (always predicting the
    train mean), test_correlation.  Two aggregations: the fit, then the test
    errors given the fitted coefficients."""
    spark = df.sparkSession
    data = _complete(df, (ts, x1, x2, y))
    cut = F.lit(split).cast("timestamp_ntz")
    train = data.where(F.col(ts) < cut)
    test = data.where(F.col(ts) >= cut)
    fit = train.agg(*_moment_aggs(x1, x2, y)).select(*_solution_columns(), F.col("my")).first()
    n_train = int(fit["n"])
    coeffs = (fit["intercept"], fit["coef_severity"], fit["coef_difficulty"])
    schema = ("n_train bigint, n_test bigint, rmse double, mae double, baseline_rmse double, "
              "test_correlation double")
    if any(c is None for c in coeffs):
        n_test = test.count()
        return spark.createDataFrame([(n_train, n_test, None, None, None, None)], schema)
    a, b1, b2 = coeffs
    pred = F.lit(a) + F.lit(b1) * F.col(x1) + F.lit(b2) * F.col(x2)
    err = pred - F.col(y)
    base = F.lit(fit["my"]) - F.col(y)
    scored = test.select(pred.alias("_pred"), F.col(y).cast("double").alias("_y"),
                         err.alias("_err"), base.alias("_base"))
    return scored.agg(
        F.lit(n_train).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("rmse"),
        F.avg(F.abs("_err")).alias("mae"),
        F.sqrt(F.avg(F.col("_base") * F.col("_base"))).alias("baseline_rmse"),
        pearson("_y", "_pred").alias("test_correlation"))
