"""Models against NumPy brute force; sketches within their stated error."""

import math

import numpy as np

from shiprisk import schemas
from shiprisk.operators import models, sketches


def _fact(spark, sev, diff, delay):
    rows = [(f"s{i}", None, "T", "A", "B", int(d), int(s), None if f is None else int(f), None)
            for i, (s, f, d) in enumerate(zip(sev, diff, delay))]
    return spark.createDataFrame(rows, schemas.FACT)


def test_linear_model_matches_lstsq(spark):
    rng = np.random.default_rng(7)
    sev, diff = rng.integers(1, 6, 300), rng.integers(1, 6, 300)
    delay = (3 + 2 * sev + 6 * diff + rng.normal(0, 5, 300)).round()
    out = models.linear_model(_fact(spark, sev, diff, delay)).first()
    X = np.column_stack([np.ones(300), sev, diff])
    beta, *_ = np.linalg.lstsq(X, delay, rcond=None)
    resid = delay - X @ beta
    r2 = 1 - (resid ** 2).sum() / ((delay - delay.mean()) ** 2).sum()
    assert out.n == 300
    for got, want in zip((out.intercept, out.coef_severity, out.coef_difficulty, out.r2), (*beta, r2)):
        assert math.isclose(got, want, rel_tol=1e-8)


def test_linear_model_collinear_is_null(spark):
    sev = np.array([1, 2, 3, 4, 5, 1, 2])
    out = models.linear_model(_fact(spark, sev, 2 * sev, sev * 3 + 1)).first()
    assert out.n == 7 and out.intercept is None and out.r2 is None


def _newton(X, y, n):
    beta = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ beta))
        g = X.T @ (y - n * p)
        H = (X * (n * p * (1 - p))[:, None]).T @ X
        step = np.linalg.solve(H, g)
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_logistic_model_matches_newton(spark):
    rng = np.random.default_rng(11)
    sev, diff = rng.integers(1, 6, 500), rng.integers(1, 6, 500)
    p = 1 / (1 + np.exp(-(-3 + 0.3 * sev + 0.8 * diff)))
    delayed = rng.random(500) < p
    delay = np.where(delayed, 30, 5)
    out = models.logistic_model(_fact(spark, sev, diff, delay)).first()
    X = np.column_stack([np.ones(500), sev, diff])
    beta = _newton(X, delayed.astype(float), np.ones(500))
    for got, want in zip((out.intercept, out.coef_severity, out.coef_difficulty), beta):
        assert math.isclose(got, want, rel_tol=1e-7, abs_tol=1e-9)
    eta = X @ beta
    loss = np.mean(np.log1p(np.exp(eta)) - delayed * eta)
    assert math.isclose(out.log_loss, loss, rel_tol=1e-8)


def test_logistic_model_without_finite_maximum(spark):
    sev = np.array([1, 2, 3, 4, 5, 1, 2, 3])
    diff = np.array([1, 1, 2, 2, 3, 3, 4, 4])
    one_class = models.logistic_model(_fact(spark, sev, diff, np.full(8, 40))).first()
    assert one_class.n == 8 and one_class.intercept is None
    separated = models.logistic_model(_fact(spark, sev, diff, np.where(diff >= 3, 40, 0))).first()
    assert separated.intercept is None and separated.log_loss is None


def _records(spark, pairs):
    rows = [(f"s{i}", None, None, t, o, d, 1, delay, None) for i, (o, d, t, delay) in enumerate(pairs)]
    return spark.createDataFrame(rows, schemas.SHIPMENTS)


def test_approximate_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(3)
    delays = rng.integers(-5, 300, 5000)
    recs = _records(spark, [("A", "B", "T", int(x)) for x in delays] + [("A", None, "T", 1)])
    row = sketches.approx_delay_quantiles(recs).first()
    values = np.sort(delays)
    n = len(values)
    assert row.n == n
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert v in set(values.tolist())
        assert (values <= v).sum() >= (q - 0.01) * n and (values < v).sum() <= (q + 0.01) * n


def test_distinct_trucks_and_heavy_hitters(spark):
    rng = np.random.default_rng(5)
    pairs = []
    for i in range(6000):
        r = rng.random()
        route = ("Hub", "X") if r < 0.3 else ("Hub", "Y") if r < 0.33 else ("C%d" % rng.integers(0, 200), "Z")
        pairs.append((*route, f"TRK-{rng.integers(100, 2000)}", 10))
    pairs += [(None, "Z", "TRK-1", 3), ("Lone", "Z", None, 1)]
    recs = _records(spark, pairs).repartition(6)
    frame = {r.origin: r for r in sketches.approx_distinct_trucks_by_origin(recs).collect()}
    hub_trucks = len({t for o, _, t, _ in pairs if o == "Hub"})
    assert abs(frame["Hub"].trucks - hub_trucks) <= 0.05 * hub_trucks
    assert frame["Lone"].trucks == 0 and frame["Lone"].shipments == 1
    hitters = {(r.origin, r.destination): r.approx_shipments for r in sketches.route_heavy_hitters(recs).collect()}
    n = len(pairs)
    true = {}
    for o, d, _, _ in pairs:
        if o is not None and d is not None:
            true[(o, d)] = true.get((o, d), 0) + 1
    for key, c in true.items():
        if c >= 0.02 * n:
            assert key in hitters
        if c < 0.01 * n:
            assert key not in hitters
    for key, c in hitters.items():
        assert abs(c - true[key]) <= 0.005 * n
