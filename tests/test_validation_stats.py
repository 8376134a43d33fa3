"""Validation statistics against hand-computed and NumPy/pandas values."""

import math

import numpy as np
import pandas as pd
import pytest

from shiprisk import schemas
from shiprisk.operators import validation as v


def _fact(spark, rows):
    full = [(f"s{i}", None, "T", "A", "B", d, sev, diff, score) for i, (d, sev, diff, score) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.FACT)


def test_bucket_denominators_and_rounding(spark):
    labels = spark.createDataFrame(
        [("a", 20, "1 - Low Risk", True), ("b", None, "1 - Low Risk", False),
         (None, 10, "1 - Low Risk", False)],
        "shipment_id string, delay_minutes int, risk_bucket string, is_delayed boolean")
    row = v.bucket_stats(labels).first()
    assert (row.shipment_count, row.avg_delay_mins, row.delayed_percentage) == (2, 15.0, 33.33)
    halves = spark.createDataFrame([("x", 28, "L", False), ("y", 28, "L", False), ("z", 28, "L", False),
                                    ("w", 28, "L", False), ("u", 28, "L", False), ("t", 29, "L", False),
                                    ("s", 28, "L", False), ("r", 28, "L", False)],
                                   "shipment_id string, delay_minutes int, risk_bucket string, is_delayed boolean")
    assert v.bucket_stats(halves).first().avg_delay_mins == 28.12


def test_pairwise_correlation_example(spark):
    x = [1, 2, 3, None, 50]
    y = [2, 4, 7, 100, None]
    fact = _fact(spark, [(yy, 1, 1, None if xx is None else float(xx)) for xx, yy in zip(x, y)])
    got = {r.feature: r.correlation for r in v.feature_correlations(fact).collect()}
    assert got["delay_risk_score"] == 0.993


@pytest.mark.parametrize("rows", [[], [(10, 1, 2, 1.8)], [(10, 3, 2, 2.2), (20, 3, 2, 2.2)]])
def test_degenerate_inputs_give_nulls(spark, rows):
    fact = _fact(spark, rows)
    assert all(r.correlation is None for r in v.feature_correlations(fact).collect())
    fit = v.trend_fit(fact).first()
    assert fit.n == len(rows) and fit.slope is None and fit.intercept is None and fit.r2 is None
    assert all(r.fitted is None for r in v.trend_band(fact).collect())


def _sample(seed=1, n=400):
    rng = np.random.default_rng(seed)
    sev = rng.integers(1, 6, n)
    diff = rng.integers(1, 6, n)
    delay = (5 * diff + 2 * sev + rng.normal(0, 8, n) * (1 + diff / 3)).round().astype(int)
    score = np.round(0.2 * sev + 0.8 * diff, 2)
    return sev, diff, delay, score


def test_trend_fit_and_band_match_numpy(spark):
    sev, diff, delay, score = _sample()
    fact = _fact(spark, [(int(d), int(s), int(f), float(c)) for d, s, f, c in zip(delay, sev, diff, score)])
    fit = v.trend_fit(fact).first()
    slope, intercept = np.polyfit(score, delay, 1)
    assert math.isclose(fit.slope, slope, rel_tol=1e-9)
    assert math.isclose(fit.intercept, intercept, rel_tol=1e-9)
    assert math.isclose(fit.r2, np.corrcoef(score, delay)[0, 1] ** 2, rel_tol=1e-9)
    # heteroskedasticity-consistent band by brute force
    e = delay - intercept - slope * score
    u = score - score.mean()
    S = (u ** 2).sum()
    n = len(score)
    band = {round(r.x, 1): r for r in v.trend_band(fact).collect()}
    for x0 in (1.0, 3.0, 5.0):
        z = x0 - score.mean()
        var = (e ** 2).sum() / n ** 2 + 2 * z * (e ** 2 * u).sum() / (n * S) + z ** 2 * (e ** 2 * u ** 2).sum() / S ** 2
        assert math.isclose(band[x0].upper - band[x0].fitted, 1.96 * math.sqrt(var), rel_tol=1e-6)


def test_weightings_match_direct_correlation(spark):
    sev, diff, delay, score = _sample(2)
    fact = _fact(spark, [(int(d), int(s), int(f), float(c)) for d, s, f, c in zip(delay, sev, diff, score)])
    sweep = {round(r.weather_weight, 1): r for r in v.weight_sweep(fact).collect()}
    for w in (0.0, 0.2, 0.7, 1.0):
        s_w = np.round(w * sev + (1 - w) * diff, 2)
        assert sweep[w].correlation == round(np.corrcoef(s_w, delay)[0, 1], 3)
    base = {r.feature: r.correlation for r in v.feature_correlations(fact).collect()}["delay_risk_score"]
    assert sweep[0.2].correlation == base
    assert sorted(r.rank for r in sweep.values()) == list(range(1, 12))
    best = v.weight_optimization(fact).first()
    grid = [(k / 100, np.corrcoef(np.round(k / 100 * sev + (1 - k / 100) * diff, 2), delay)[0, 1])
            for k in range(101)]
    top = max(grid, key=lambda t: (round(t[1], 12), -t[0]))
    assert math.isclose(best.weather_weight, top[0]) and math.isclose(best.correlation, top[1], rel_tol=1e-9)
    assert math.isclose(best.baseline_correlation, grid[20][1], rel_tol=1e-9)


def test_correlation_matrix_is_symmetric(spark):
    sev, diff, delay, score = _sample(3)
    fact = _fact(spark, [(int(d), int(s), int(f), float(c)) for d, s, f, c in zip(delay, sev, diff, score)])
    m = {(r.x, r.y): (r.n, r.correlation) for r in v.correlation_matrix(fact).collect()}
    assert len(m) == 16
    for (x, y), val in m.items():
        assert m[(y, x)] == val
        if x == y:
            assert val[1] == 1.0
    frame = pd.DataFrame({"delay_minutes": delay, "route_difficulty_index": diff})
    assert m[("delay_minutes", "route_difficulty_index")][1] == round(frame.corr().iloc[0, 1], 3)


def test_bootstrap_band_brackets_the_line(spark):
    sev, diff, delay, score = _sample(4)
    fact = _fact(spark, [(int(d), int(s), int(f), float(c)) for d, s, f, c in zip(delay, sev, diff, score)])
    boot = {round(r.x, 1): r for r in v.trend_band_bootstrap(fact, n_boot=200).collect()}
    # the band does not depend on how the data is partitioned
    again = {round(r.x, 1): r for r in v.trend_band_bootstrap(fact.repartition(3), n_boot=200).collect()}
    for x0, row in boot.items():
        assert (row.lower, row.upper) == (again[x0].lower, again[x0].upper)
        assert math.isclose(row.fitted, again[x0].fitted, rel_tol=1e-12)
    hc = {round(r.x, 1): r for r in v.trend_band(fact).collect()}
    assert len(boot) == 21
    for x0 in (1.0, 3.0, 5.0):
        b, h = boot[x0], hc[x0]
        assert b.lower < b.fitted < b.upper
        # resampling and closed-form widths agree roughly
        assert 0.6 < (b.upper - b.lower) / (h.upper - h.lower) < 1.6
