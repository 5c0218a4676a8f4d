import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlife.operators.fitting import (
    FALLBACK_2P,
    OK,
    TOO_FEW,
    fit_log_moments,
    fit_weibull_2p,
    fit_weibull_models,
)

# Made-up lifetimes: whole-cycle quantiles of a shifted Weibull distribution.
SAMPLE = [round(140 + 70 * (-math.log(1 - (i + 0.5) / 36)) ** (1 / 1.6)) for i in range(36)]


def profile(values, gamma=0.0):
    """Best scale, shape and log-likelihood at a location, by bisection on the shape equation."""
    t = np.asarray(values, float) - gamma
    logs, u = np.log(t), t / t.max()
    low, high = 1e-3, 1e4
    for _ in range(200):
        b = math.sqrt(low * high)
        w = u**b
        low, high = (b, high) if (w * logs).sum() / w.sum() - 1 / b - logs.mean() < 0 else (low, b)
    alpha = t.max() * (u**b).mean() ** (1 / b)
    return alpha, b, len(t) * math.log(b / alpha) + (b - 1) * np.log(t / alpha).sum() - ((t / alpha) ** b).sum()


def life(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "lifetime double")


def test_sample_fits(spark):
    f2, f3 = fit_weibull_models(life(spark, SAMPLE))
    assert (f2.n, f2.n_distinct, f2.status) == (36, len(set(SAMPLE)), OK)
    assert (f2.alpha, f2.beta, f2.loglik) == pytest.approx(profile(SAMPLE), rel=1e-6)
    gammas = np.linspace(min(SAMPLE) - 60, min(SAMPLE) - 0.01, 6000)
    best = max((p for p in (profile(SAMPLE, g) for g in gammas) if p[1] >= 1), key=lambda p: p[2])
    assert f3.status == OK
    assert f3.loglik == pytest.approx(best[2], rel=1e-5)
    logs = np.log(SAMPLE)
    lm = fit_log_moments(life(spark, SAMPLE)).first()
    assert lm.beta == pytest.approx(math.pi / math.sqrt(6) / logs.std(ddof=1), rel=1e-6)


def test_invalid_values_are_left_out(spark):
    base = fit_weibull_2p(life(spark, SAMPLE))
    noisy = fit_weibull_2p(life(spark, SAMPLE + [None, 0, -5, float("nan")]))
    assert noisy.n == base.n
    assert noisy.alpha == pytest.approx(base.alpha, rel=1e-12)


def test_scale_and_shift_laws(spark):
    f = fit_weibull_2p(life(spark, SAMPLE))
    g = fit_weibull_2p(life(spark, [3 * v for v in SAMPLE]))
    assert g.alpha == pytest.approx(3 * f.alpha, rel=1e-8)
    assert g.beta == pytest.approx(f.beta, rel=1e-8)
    _, a = fit_weibull_models(life(spark, SAMPLE))
    _, b = fit_weibull_models(life(spark, [v + 50 for v in SAMPLE]))
    assert b.gamma == pytest.approx(a.gamma + 50, rel=1e-3)
    assert b.beta == pytest.approx(a.beta, rel=1e-2)


def test_too_few_and_fallback(spark):
    f2, f3 = fit_weibull_models(life(spark, [100, 100, None]))
    assert f2.status == TOO_FEW and f2.alpha is None
    assert f3.status == TOO_FEW
    f2, f3 = fit_weibull_models(life(spark, [100, 200, 200]))
    assert f2.status == OK and f3.status == TOO_FEW
    # Very spread lifetimes: shape below 1 everywhere, so 3P falls back.
    f2, f3 = fit_weibull_models(life(spark, [1, 2, 5, 40, 300, 2000, 9000, 60000]))
    assert f2.beta < 1
    assert f3.status == FALLBACK_2P and f3.gamma == 0.0 and f3.alpha == f2.alpha


def brute_force_2p(t):
    """Independent NumPy solution: bisection on the profile score."""
    t = np.asarray(t, float)
    lt = np.log(t / t.max())

    def g(b):
        w = np.exp(b * lt)
        return (w * lt).sum() / w.sum() - 1 / b - lt.mean()

    lo, hi = 1e-3, 1e3
    for _ in range(200):
        mid = math.sqrt(lo * hi)
        lo, hi = (mid, hi) if g(mid) < 0 else (lo, mid)
    beta = math.sqrt(lo * hi)
    alpha = t.max() * (np.exp(beta * lt).mean()) ** (1 / beta)
    ll = np.sum(np.log(beta) - beta * np.log(alpha) + (beta - 1) * np.log(t) - (t / alpha) ** beta)
    return alpha, beta, ll


def test_history_fit_against_brute_force(spark, sf001):
    hist = spark.read.parquet(f"{sf001}/engine_cycles.parquet")
    lifetimes = hist.where(F.col("cycle") == F.col("max_cycle")).select(F.col("cycle").cast("double").alias("lifetime"))
    t = [r[0] for r in lifetimes.collect() if r[0] > 0]
    a, b, ll = brute_force_2p(t)
    f2, f3 = fit_weibull_models(lifetimes)
    assert f2.n == len(t)
    assert f2.alpha == pytest.approx(a, rel=1e-9)
    assert f2.beta == pytest.approx(b, rel=1e-9)
    assert f2.loglik == pytest.approx(ll, rel=1e-10)
    # 3P: a dense brute-force profile over the location never beats the fit.
    best = -math.inf
    for gam in np.linspace(0, min(t) - 1e-3, 400):
        a3, b3, l3 = brute_force_2p([x - gam for x in t])
        if b3 >= 1:
            best = max(best, l3)
    assert f3.loglik >= f2.loglik
    assert f3.loglik >= best - 1e-6 * abs(best)


def best_3p(values):
    """Highest log-likelihood over locations whose shape is at least 1, by ever finer grids."""
    low, high, best = 0.0, min(values) * (1 - 1e-12), -math.inf
    for _ in range(8):
        grid = np.linspace(low, high, 60)
        fits = [profile(values, g) for g in grid]
        scores = [ll if shape >= 1 else -math.inf for _, shape, ll in fits]
        k = int(np.argmax(scores))
        best = max(best, scores[k])
        low, high = grid[max(k - 1, 0)], grid[min(k + 1, len(grid) - 1)]
    return best


@pytest.mark.parametrize(("n", "seed"), [(300, 0), (300, 1), (300, 2), (3000, 3)])
def test_best_shape_near_one(spark, n, seed):
    """Shifted exponential lifetimes: the likelihood rises up to the location where the shape is 1."""
    values = (150 + np.random.default_rng(seed).exponential(50, n)).tolist()
    two, three = fit_weibull_models(life(spark, values))
    alpha, beta, loglik = profile(values)
    assert two.alpha == pytest.approx(alpha, rel=1e-8)
    assert two.beta == pytest.approx(beta, rel=1e-8)
    assert two.loglik == pytest.approx(loglik, rel=1e-10)
    assert three.loglik == pytest.approx(best_3p(values), rel=1e-6)


def test_observed_information_matches_finite_differences(spark):
    from fleetlife.operators.fitting import observed_information

    t = np.array(SAMPLE, float)
    a, b, g = 61.07, 1.9, 140.0

    def ll(p):
        x = t - p[2]
        return np.sum(np.log(p[1]) - p[1] * np.log(p[0]) + (p[1] - 1) * np.log(x) - (x / p[0]) ** p[1])

    p0 = np.array([a, b, g])
    h = np.array([1e-3, 1e-5, 1e-4])
    num = np.zeros((3, 3))
    for i in range(3):
        for j in range(3):
            ei, ej = np.eye(3)[i] * h[i], np.eye(3)[j] * h[j]
            num[i, j] = (ll(p0 + ei + ej) - ll(p0 + ei - ej) - ll(p0 - ei + ej) + ll(p0 - ei - ej)) / (4 * h[i] * h[j])
    info = np.array(observed_information(life(spark, SAMPLE), a, b, g))
    assert np.allclose(info, -num, rtol=1e-4, atol=1e-6)


@pytest.mark.parametrize("values", [[200.0, 200.01], [1e-9, 1e9]])
def test_very_close_and_very_wide_lifetimes_have_a_fit(spark, values):
    fit = fit_weibull_2p(life(spark, values))
    assert fit.status == OK
    u = np.array(values) / max(values)
    w = u**fit.beta
    score = (w * np.log(u)).sum() / w.sum() - np.log(u).mean() - 1 / fit.beta
    assert score == pytest.approx(0, abs=1e-6 / fit.beta)
