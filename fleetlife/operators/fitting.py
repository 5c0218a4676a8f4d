"""Maximum-likelihood Weibull fits computed with Spark aggregations.

The lifetimes never leave the cluster.  They are first reduced to
``(t, w)``: each distinct positive lifetime with its multiplicity.  Engines
still running can take part with the age they have reached: a third column
``d`` then says how many of the ``w`` engines at ``t`` failed there, and the
others count as having survived to ``t``.  A fit is then a short sequence of grouped aggregations over that table, each one
evaluating a bounded grid of candidate parameters:

* **2P** (scale alpha, shape beta).  For a shape beta the likelihood is
  maximised by ``alpha^beta = sum(w t^beta) / n``; the shape solves
  ``g(beta) = S1/S0 - 1/beta - mean(ln u) = 0`` with ``u = t / max t``,
  ``S0 = sum w u^beta`` and ``S1 = sum w u^beta ln u``.  ``g`` increases in
  beta.  A statistics pass gives the log-moment estimate, a grid of
  candidate shapes around it brackets the root, and Newton steps using
  ``S2 = sum w u^beta ln^2 u`` at exactly evaluated points finish it.
* **3P** (adds the location gamma).  The profile likelihood is maximised
  over a grid of locations in ``[0, min t)``; every location's 2P problem on
  ``t - gamma`` is solved in the same passes, the neighbourhood of the best
  location is refined, and finer location grids around it settle the
  optimum.  Locations whose shape falls below 1 are excluded: there the
  likelihood grows without bound as gamma nears ``min t`` (a non-regular
  case), so no finite maximum exists.

A joint 2P+3P fit is a statistics pass and three candidate passes; roots
that fall outside a grid, and a best shape near 1, get extra passes.  Each pass returns one row per
candidate (a few thousand at most) and the driver only chooses the next
grid.  The work per pass is linear in the number of distinct lifetimes
and spread over the cluster.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.weibull import as_col

# Status values reported with every fit.
OK = "ok"
TOO_FEW = "too_few"
FALLBACK_2P = "fallback_2p"
NO_ROOT = "no_root"
KEPT_LAST = "kept_last"

# Candidate shapes of the first pass cover this range geometrically.
SHAPE_LOW = 1e-6
SHAPE_HIGH = 1e9

# Euler-Mascheroni constant to four places, as the log-moment estimate
# has always used it.
EULER_GAMMA_4 = 0.5772


@dataclass(frozen=True)
class WeibullFit:
    """One fitted model.  ``gamma`` is 0 for a two-parameter fit."""

    k: int
    n: int
    n_distinct: int
    alpha: float | None
    beta: float | None
    gamma: float | None
    loglik: float | None
    status: str
    # Observed-information standard errors of alpha and beta (gamma fixed).
    se_alpha: float | None = None
    se_beta: float | None = None

    @property
    def ok(self) -> bool:
        return self.alpha is not None and self.beta is not None

    def as_row(self) -> dict:
        return asdict(self)


# ---------------------------------------------------------------------------
# Lifetime bags
# ---------------------------------------------------------------------------


def valid_lifetime(c) -> "F.Column":
    """True for a usable lifetime: not NULL, NaN or infinite, and positive."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (c > 0) & (c < F.lit(float("inf")))


def lifetime_counts(life: DataFrame, column: str = "lifetime") -> DataFrame:
    """Distinct usable lifetimes ``t`` with their multiplicity ``w``.

    Repeated values are separate failures, so they are counted, not
    dropped.  The size of the result depends on how many distinct values
    occur, not on the size of the fleet.
    """
    t = F.col(column).cast("double")
    return (
        life.select(t.alias("t"))
        .where(valid_lifetime("t"))
        .groupBy("t")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def censored_counts(lifetimes: DataFrame) -> DataFrame:
    """Distinct ages ``t`` with the engines ``w`` that reached them and the failures ``d`` there.

    ``lifetimes`` has an age ``t``, how often it occurs ``n`` and ``failed``:
    whether it ended in a failure.
    """
    usable = lifetimes.select(F.col("t").cast("double").alias("t"), "n", "failed").where(valid_lifetime("t"))
    return usable.groupBy("t").agg(F.sum("n").alias("w"), F.sum(F.when(F.col("failed"), F.col("n")).otherwise(0)).alias("d"))


def spread(counts: DataFrame) -> DataFrame:
    """Spread the (usually small) count table over the available cores.

    Adaptive execution coalesces a small aggregate into one partition,
    which would run every candidate pass in a single task.  An explicit
    round-robin repartition keeps the passes parallel.
    """
    n = counts.sparkSession.sparkContext.defaultParallelism
    if "d" not in counts.columns:
        counts = counts.withColumn("d", F.col("w"))  # every lifetime ended in a failure
    return counts.repartition(max(1, int(n)))


@dataclass(frozen=True)
class _Stats:
    n: int
    n_distinct: int
    tmin: float | None
    tmax: float | None
    beta0: float | None  # log-moment estimate of the shape, to seed brackets
    total: float | None  # sum of all ages, and how many there are
    at_risk: int

    def mean_beyond(self, gamma: float) -> float:
        """At most the scale that is optimal for shape 1 at this location."""
        return (self.total - self.at_risk * gamma) / self.n


def _stats(counts: DataFrame) -> _Stats:
    lt = F.log("t")
    row = counts.agg(
        F.sum("d").alias("n"),
        F.count_if(F.col("d") > 0).alias("nd"),
        F.min(F.when(F.col("d") > 0, F.col("t"))).alias("tmin"),
        F.max("t").alias("tmax"),
        F.sum(F.col("w") * F.col("t")).alias("total"),
        F.sum("w").alias("at_risk"),
        F.sum(F.col("d") * lt).alias("s1"),
        F.sum(F.col("d") * lt * lt).alias("s2"),
    ).first()
    n = int(row["n"] or 0)
    beta0 = None
    if n >= 2:
        mean = row["s1"] / n
        var = max(row["s2"] - n * mean * mean, 0.0) / (n - 1)
        if var > 0:
            beta0 = math.pi / math.sqrt(6.0 * var)
    return _Stats(n, int(row["nd"] or 0), row["tmin"], row["tmax"], beta0, row["total"], int(row["at_risk"] or 0))


# ---------------------------------------------------------------------------
# Candidate grids
# ---------------------------------------------------------------------------


@dataclass
class _Point:
    """Sums at one (gamma, beta) candidate."""

    gamma: float
    beta: float
    s0: float
    s1: float
    s2: float
    l1: float  # sum d ln u, independent of beta

    def g(self, n: int) -> float:
        return self.s1 / self.s0 - 1.0 / self.beta - self.l1 / n

    def dg(self) -> float:
        m = self.s1 / self.s0
        return self.s2 / self.s0 - m * m + 1.0 / (self.beta * self.beta)


def _grid_sums(
    counts: DataFrame,
    tmax: float,
    gammas: list[float],
    lows: list[float],
    highs: list[float],
    size: int,
) -> DataFrame:
    """Sums for ``size`` geometric shapes in [low_j, high_j] at each gamma_j.

    One grouped aggregation over the lifetime counts; the candidates are
    generated per row with ``explode(sequence(...))``, so no join is needed.
    """
    n_g = len(gammas)
    j = F.col("j")
    gam = F.element_at(F.array(*[F.lit(float(g)) for g in gammas]), j + 1)
    lnlo = F.element_at(F.array(*[F.lit(math.log(v)) for v in lows]), j + 1)
    lnhi = F.element_at(F.array(*[F.lit(math.log(v)) for v in highs]), j + 1)
    step = (lnhi - lnlo) / F.lit(float(max(size - 1, 1)))
    # ln u depends on the lifetime and the location only: compute it once
    # per location, then fan out over the candidate shapes.
    per_location = counts.select(
        F.col("w").cast("double").alias("w"),
        F.col("d").cast("double").alias("d"),
        F.explode(F.sequence(F.lit(0), F.lit(n_g - 1))).alias("j"),
        F.col("t"),
    ).select(
        "w",
        "d",
        "j",
        # NULL, and so left out, for engines still running below the location.
        F.log((F.col("t") - gam) / (F.lit(float(tmax)) - gam)).alias("lu"),
        lnlo.alias("lnlo"),
        step.alias("step"),
    )
    k = F.col("k")
    beta = F.exp(F.col("lnlo") + k.cast("double") * F.col("step"))
    e = F.col("w") * F.exp(beta * F.col("lu"))
    return (
        per_location.select("w", "d", "j", "lu", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("k"), "lnlo", "step")
        .select("j", "k", "d", "lu", e.alias("e"))
        .groupBy("j", "k")
        .agg(
            F.sum("e").alias("s0"),
            F.sum(F.col("e") * F.col("lu")).alias("s1"),
            F.sum(F.col("e") * F.col("lu") * F.col("lu")).alias("s2"),
            F.sum(F.col("d") * F.col("lu")).alias("l1"),
        )
    )


def _evaluate(
    counts: DataFrame,
    tmax: float,
    gammas: list[float],
    lows: list[float],
    highs: list[float],
    size: int,
) -> dict[int, list[_Point]]:
    """Collect the candidate sums of one pass, indexed by location."""
    n_g = len(gammas)
    rows = _grid_sums(counts, tmax, gammas, lows, highs, size).collect()
    out: dict[int, list] = {i: [None] * size for i in range(n_g)}
    for r in rows:
        jj, kk = int(r["j"]), int(r["k"])
        lo, hi = math.log(lows[jj]), math.log(highs[jj])
        b = math.exp(lo + kk * (hi - lo) / max(size - 1, 1))
        out[jj][kk] = _Point(gammas[jj], b, r["s0"], r["s1"], r["s2"], r["l1"])
    return out


@dataclass
class _Solved:
    gamma: float
    beta: float | None
    lo: float | None
    hi: float | None
    point: _Point | None  # grid point nearest the root, for sums
    side: str | None = None  # 'low' or 'high' when the root lies outside the grid

    def loglik_estimate(self, n: int, tmax: float) -> float | None:
        if self.beta is None or self.point is None:
            return None
        p = self.point
        return _loglik(n, tmax - self.gamma, self.beta, _ln_s0_near(p, self.beta), p.l1)


def _ln_s0_near(p: _Point, beta: float) -> float:
    """ln S0 at ``beta`` to second order around the evaluated point."""
    d = beta - p.beta
    m1 = p.s1 / p.s0
    return math.log(p.s0) + d * m1 + 0.5 * d * d * (p.s2 / p.s0 - m1 * m1)


def _loglik(n: int, xmax: float, beta: float, ln_s0: float, l1: float) -> float:
    """Profile log-likelihood at the scale that is optimal for ``beta``."""
    ln_alpha = math.log(xmax) + (ln_s0 - math.log(n)) / beta
    sum_ln_x = l1 + n * math.log(xmax)
    return n * math.log(beta) - n * beta * ln_alpha + (beta - 1.0) * sum_ln_x - n


def _solve(points: list[_Point], n: int) -> _Solved:
    """Bracket the root of g on a grid and polish it with one Newton step."""
    gam = points[0].gamma
    gs = [p.g(n) for p in points]
    if any(not math.isfinite(v) for v in gs):
        return _Solved(gam, None, None, None, None)
    k = next((i for i, v in enumerate(gs) if v >= 0.0), None)
    if k is None:
        return _Solved(gam, None, points[-1].beta, None, None, "high")
    if k == 0:
        return _Solved(gam, None, None, points[0].beta, None, "low")
    a, b = points[k - 1], points[k]
    near = a if abs(gs[k - 1]) <= abs(gs[k]) else b
    beta = near.beta - near.g(n) / near.dg()
    if not (a.beta <= beta <= b.beta) or not math.isfinite(beta):
        # Fall back to interpolation inside the bracket.
        ga, gb = gs[k - 1], gs[k]
        beta = a.beta + (b.beta - a.beta) * (-ga) / (gb - ga) if gb != ga else a.beta
    return _Solved(gam, beta, a.beta, b.beta, near)


def _solve_all(grid: dict[int, list[_Point]], n: int) -> list[_Solved]:
    return [_solve(grid[j], n) for j in sorted(grid)]


def _finish(counts: DataFrame, st: _Stats, gamma: float, beta: float, k: int, status: str) -> WeibullFit:
    """Exact sums at the solution, one more Newton step, then alpha and loglik."""
    p = _evaluate(counts, st.tmax, [gamma], [beta], [beta], 1)[0][0]
    beta = beta - p.g(st.n) / p.dg()
    return _fit_from_point(p, beta, st, gamma, k, status)


def _fit_from_point(p: _Point, beta: float, st: _Stats, gamma: float, k: int, status: str) -> WeibullFit:
    n = st.n
    xmax = st.tmax - gamma
    ln_s0 = _ln_s0_near(p, beta)
    ln_alpha = math.log(xmax) + (ln_s0 - math.log(n)) / beta
    alpha = math.exp(ln_alpha)
    loglik = _loglik(n, xmax, beta, ln_s0, p.l1)
    se_a, se_b = _standard_errors(p, beta, n, xmax, alpha)
    return WeibullFit(k, n, st.n_distinct, alpha, beta, float(gamma), loglik, status, se_a, se_b)


def _standard_errors(p: _Point, beta: float, n: int, xmax: float, alpha: float):
    """Standard errors of alpha and beta from the observed information."""
    try:
        c = n / p.s0  # (xmax/alpha)^beta at the fitted scale
        d = math.log(xmax / alpha)
        sz = c * p.s0
        szl = c * (p.s1 + d * p.s0)
        szl2 = c * (p.s2 + 2 * d * p.s1 + d * d * p.s0)
        h_aa = beta / alpha**2 * (n - (beta + 1) * sz)
        h_bb = -n / beta**2 - szl2
        h_ab = (-n + sz + beta * szl) / alpha
        det = h_aa * h_bb - h_ab * h_ab
        var_a = -h_bb / det
        var_b = -h_aa / det
        if var_a <= 0 or var_b <= 0:
            return None, None
        return math.sqrt(var_a), math.sqrt(var_b)
    except (ZeroDivisionError, ValueError, OverflowError):
        return None, None


# ---------------------------------------------------------------------------
# Public fits
# ---------------------------------------------------------------------------


# Grid sizes of the candidate passes, the same for every input.
LOCATIONS = 129  # locations per location grid
SHAPES = 64  # shapes per location in the first pass and when narrowing a bracket
NARROW_SHAPES = 32  # shapes per location when the location grid is refined
SHAPES_2P = 320  # shapes in the first pass of a 2P-only fit

# The location search ends once neighbouring locations differ by less than
# this share of the log-likelihood.
LOGLIK_TOLERANCE = 1e-7


def _too_few(k: int, st: _Stats) -> WeibullFit:
    return WeibullFit(k, st.n, st.n_distinct, None, None, None, None, TOO_FEW)


def fit_weibull_models(
    life: DataFrame | None,
    column: str = "lifetime",
    *,
    counts: DataFrame | None = None,
) -> tuple[WeibullFit, WeibullFit]:
    """Fit the 2P and the 3P model of one bag of lifetimes together.

    ``life`` holds one row per lifetime in ``column``; NULL, NaN,
    non-positive and infinite values are left out.  ``counts`` can be given
    instead, with engines still running in it (``censored_counts``).  Both fits share their
    passes (location 0 is the 2P problem).  Returns ``(fit2, fit3)``.
    """
    if counts is None:
        if life is None:
            raise ValueError("give lifetimes or their counts")
        counts = lifetime_counts(life, column)
    counts = spread(counts).persist()
    try:
        return _fit_both(counts)
    finally:
        counts.unpersist()


def fit_weibull_2p(life: DataFrame, column: str = "lifetime") -> WeibullFit:
    """Maximum-likelihood 2P fit (complete data)."""
    counts = spread(lifetime_counts(life, column)).persist()
    try:
        st = _stats(counts)
        if st.n_distinct < 2:
            return _too_few(2, st)
        lo, hi = _seed_bracket(st, 4.0, 4.0, reach_one=False)
        s = _solve_all(_evaluate(counts, st.tmax, [0.0], [lo], [hi], SHAPES_2P), st.n)
        s = _refine(counts, st, s, [0])[0]
        if s.beta is None:
            return WeibullFit(2, st.n, st.n_distinct, None, None, None, None, NO_ROOT)
        return _finish(counts, st, 0.0, s.beta, 2, OK)
    finally:
        counts.unpersist()


def fit_weibull_3p(life: DataFrame, column: str = "lifetime") -> WeibullFit:
    """Maximum-likelihood 3P fit by profile likelihood over the location."""
    return fit_weibull_models(life, column)[1]


def _gamma_grid(lo: float, hi: float, points: int) -> list[float]:
    if points <= 1 or hi <= lo:
        return [lo]
    return [lo + (hi - lo) * i / (points - 1) for i in range(points)]


def _seed_bracket(st: _Stats, below: float, above: float, reach_one: bool = True) -> tuple[float, float]:
    """A shape bracket around the log-moment estimate.

    With ``reach_one`` it spans at least [0.5, 2], so every location can be
    classed as shape above or below 1 (the 3P search needs that).
    """
    b0 = st.beta0 if st.beta0 and math.isfinite(st.beta0) else 1.0
    lo = max(b0 / below, SHAPE_LOW)
    hi = min(b0 * above, SHAPE_HIGH)
    if reach_one:
        lo, hi = min(lo, 0.5), max(hi, 2.0)
    return lo, hi


# A root is considered located once its bracket is this narrow (ratio).
_LOCATED = 1.01


def _refine(counts, st, solved: list[_Solved], which: list[int], size: int = SHAPES, rounds: int = 8) -> list[_Solved]:
    """Narrow the brackets of the entries ``which`` until their roots are located.

    Roots found outside their grid are searched in the remaining range.
    Entries already located are left alone, so usually no pass runs.
    """
    solved = list(solved)
    for _ in range(rounds):
        todo, lows, highs = [], [], []
        for i in which:
            s = solved[i]
            if s.beta is not None and s.hi / s.lo <= _LOCATED:
                continue
            if s.beta is not None:
                lo, hi = s.lo, s.hi
            elif s.side == "low" and s.hi is not None and s.hi > SHAPE_LOW * 1.0001:
                lo, hi = SHAPE_LOW, s.hi
            elif s.side == "high" and s.lo is not None and s.lo < SHAPE_HIGH / 1.0001:
                lo, hi = s.lo, SHAPE_HIGH
            else:
                continue
            todo.append(i)
            lows.append(lo)
            highs.append(hi)
        if not todo:
            break
        grid = _evaluate(counts, st.tmax, [solved[i].gamma for i in todo], lows, highs, size)
        for pos, i in enumerate(todo):
            solved[i] = _solve(grid[pos], st.n)
    return solved


def _fit_both(counts: DataFrame):
    st = _stats(counts)
    if st.n_distinct < 2:
        return _too_few(2, st), _too_few(3, st)

    three = st.n_distinct >= 3
    upper = st.tmin - min(1e-4, st.tmin * 1e-6) if three else 0.0
    gammas = _gamma_grid(0.0, upper, LOCATIONS) if three else [0.0]
    size = len(gammas)

    # Pass 1: a shape grid around the log-moment estimate at every location.
    lo1, hi1 = _seed_bracket(st, 20.0, 5.0)
    solved = _solve_all(_evaluate(counts, st.tmax, gammas, [lo1] * size, [hi1] * size, SHAPES), st.n)
    # Pass 2 refines only what the result depends on: location 0 (the 2P
    # fit) and the neighbourhood of the best location, inside their
    # brackets or beyond the grid where a root lies outside it.  A location
    # whose shape is below the seed's lower end (at most 0.5) cannot be a
    # 3P candidate, so only location 0 is followed there.
    first = _best(solved, st) if three else None
    focus = {0}
    if first is not None:
        j = solved.index(first)
        focus.update(range(max(j - 2, 0), min(j + 3, size)))
    lows, highs, idx = [], [], []
    for i in sorted(focus):
        s = solved[i]
        if s.beta is not None:
            lo, hi = s.lo, s.hi
        elif s.side == "high":
            lo, hi = hi1, SHAPE_HIGH
        elif s.side == "low" and i == 0:
            lo, hi = SHAPE_LOW, lo1
        else:
            continue
        idx.append(i)
        lows.append(lo)
        highs.append(hi)
    if idx:
        grid = _evaluate(counts, st.tmax, [gammas[i] for i in idx], lows, highs, SHAPES)
        for pos, i in enumerate(idx):
            solved[i] = _solve(grid[pos], st.n)
    solved = _refine(counts, st, solved, [0])

    two = solved[0]
    best = _best(solved, st) if three else None
    p2 = None
    if best is not None:
        j = solved.index(best)
        solved = _refine(counts, st, solved, [j])
        best = solved[j] if solved[j].beta is not None and solved[j].beta >= 1.0 else best
        # Refine the location grid until it no longer matters which of two
        # neighbouring locations is taken.  Where the best location borders on
        # shapes below 1 the likelihood still rises there, so this takes more
        # refinements than around a smooth maximum.  That border is followed
        # beside a smooth maximum if it can have the higher likelihood: at
        # shape 1 the likelihood needs no more than the mean lifetime.
        searches, border = [(best, _best)], _border(solved, st)
        if border is not None and border is not best:
            beyond = next(s.gamma for s in solved if s.gamma > border.gamma)
            scale = st.mean_beyond(beyond)
            if scale <= 0 or -st.n * (math.log(scale) + 1) > best.loglik_estimate(st.n, st.tmax):
                searches.append((border, _border))
        beta_2p, found = two.beta, []
        for at, pick in searches:
            grid = solved
            for _ in range(8):
                at, grid, p = _narrow(counts, st, grid, at, beta_2p, pick)
                if p is not None:
                    p2, beta_2p = p, None
                if _settled(grid, at, st):
                    break
            found.append(at)
        best = _best(found, st)
    if two.beta is None:
        fit2 = WeibullFit(2, st.n, st.n_distinct, None, None, None, None, NO_ROOT)
    elif p2 is None:
        fit2 = _finish(counts, st, 0.0, two.beta, 2, OK)
    else:
        fit2 = _fit_from_point(p2, two.beta - p2.g(st.n) / p2.dg(), st, 0.0, 2, OK)

    if not three:
        fit3 = _too_few(3, st)
    elif best is None:
        fit3 = (
            WeibullFit(3, st.n, st.n_distinct, fit2.alpha, fit2.beta, 0.0, fit2.loglik, FALLBACK_2P,
                       fit2.se_alpha, fit2.se_beta)
            if fit2.ok
            else WeibullFit(3, st.n, st.n_distinct, None, None, None, None, NO_ROOT)
        )
    else:
        point, beta = best.point, best.beta
        fit3 = _fit_from_point(point, beta, st, best.gamma, 3, OK)
        if fit2.ok and fit3.loglik < fit2.loglik and fit2.beta >= 1.0:
            # Location 0 is itself a candidate; keep the better of the two.
            fit3 = WeibullFit(3, st.n, st.n_distinct, fit2.alpha, fit2.beta, 0.0, fit2.loglik, OK,
                              fit2.se_alpha, fit2.se_beta)
    return fit2, fit3


def _best(solved: list[_Solved], st: _Stats) -> _Solved | None:
    scored = []
    for s in solved:
        if s.beta is None or s.beta < 1.0:
            continue
        ll = s.loglik_estimate(st.n, st.tmax)
        if ll is not None and math.isfinite(ll):
            scored.append((ll, -s.gamma, s))
    if not scored:
        return None
    return max(scored, key=lambda x: (x[0], x[1]))[2]


def _border(solved: list[_Solved], st: _Stats) -> _Solved | None:
    """The last location before shapes fall below 1, if they do."""
    k = max((i for i, s in enumerate(solved) if s.beta is not None and s.beta >= 1.0), default=len(solved))
    return solved[k] if k + 1 < len(solved) else None


def _settled(solved: list[_Solved], best: _Solved, st: _Stats) -> bool:
    """Whether the log-likelihood hardly differs between ``best`` and its neighbours."""
    i = next((k for k, s in enumerate(solved) if s is best), None)
    if i is None:
        return True  # the refined grid held nothing better
    top = best.loglik_estimate(st.n, st.tmax)
    near = [s.loglik_estimate(st.n, st.tmax) for s in solved[max(i - 1, 0) : i + 2] if s is not best and s.beta is not None and s.beta >= 1.0]
    return bool(near) and all(abs(top - x) <= LOGLIK_TOLERANCE * abs(top) for x in near)


def _narrow(counts, st, solved, best, beta_2p, pick):
    """One refinement of the location grid between the neighbours of the best.

    ``pick`` chooses the location to follow on the new grid.
    When ``beta_2p`` is given, the same pass evaluates location 0 exactly at
    that shape, which finishes the 2P fit.  Returns the best location, the
    new grid's solutions and that 2P point (or None).
    """
    gs = [s.gamma for s in solved]
    i = gs.index(best.gamma)
    lo_g = gs[max(i - 1, 0)]
    hi_g = gs[min(i + 1, len(gs) - 1)]
    # The neighbours' shapes bracket the new ones closely, which makes their
    # Newton steps exact enough to tell on which side of 1 a shape lies.
    around = solved[max(i - 1, 0) : i + 2]
    near = [s.beta if s.beta is not None else 1.0 for s in around]
    b_lo = max(min(near) * 0.995, SHAPE_LOW)
    b_hi = min(max(near) * 1.005, SHAPE_HIGH)
    gammas = _gamma_grid(lo_g, hi_g, LOCATIONS)
    size = len(gammas)
    lows, highs, locs = [b_lo] * size, [b_hi] * size, list(gammas)
    if beta_2p is not None:
        locs.append(0.0)
        lows.append(beta_2p)
        highs.append(beta_2p)
    grid = _evaluate(counts, st.tmax, locs, lows, highs, NARROW_SHAPES)
    p2 = grid[size][0] if beta_2p is not None else None
    new = [_solve(grid[j], st.n) for j in range(size)]
    # Roots that left the warm bracket are searched beyond it, unless the
    # shape is known to be below 1.
    lost = [j for j, s in enumerate(new) if s.beta is None and not (s.side == "low" and s.hi < 1.0)]
    new = _refine(counts, st, new, lost)
    nb = pick(new, st)
    if nb is None:
        return best, solved, p2
    return nb, new, p2


# ---------------------------------------------------------------------------
# Closed-form and evaluation helpers
# ---------------------------------------------------------------------------


def fit_log_moments(life: DataFrame, column: str = "lifetime") -> DataFrame:
    """Closed-form Weibull estimate from the mean and variance of ln t.

    ``beta = pi / (s sqrt 6)`` and ``ln alpha = m + 0.5772 / beta`` with m and
    s the mean and sample standard deviation of the log lifetimes.  One
    row: n, mean_log, var_log, beta, ln_alpha, alpha.  A lazy aggregation.
    """
    t = F.col(column).cast("double")
    agg = (
        life.select(t.alias("t"))
        .where(valid_lifetime("t"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.log("t")).alias("mean_log"),
            F.var_samp(F.log("t")).alias("var_log"),
        )
    )
    var_ok = F.col("var_log").isNotNull() & (F.col("var_log") > 0) & (F.col("n") >= 2)
    beta = F.when(var_ok, F.lit(math.pi) / (F.sqrt("var_log") * F.lit(math.sqrt(6.0))))
    ln_alpha = F.when(var_ok, F.col("mean_log") + F.lit(EULER_GAMMA_4) / beta)
    return agg.select(
        F.col("n").cast("long").alias("n"),
        "mean_log",
        F.when(F.col("n") >= 2, F.col("var_log")).alias("var_log"),
        beta.alias("beta"),
        ln_alpha.alias("ln_alpha"),
        F.exp(ln_alpha).alias("alpha"),
    )


def observed_information(life: DataFrame, alpha: float, beta: float, gamma: float = 0.0, column: str = "lifetime"):
    """Observed information of the Weibull log-likelihood at (alpha, beta, gamma).

    One aggregation over the distinct lifetimes gives the sums the second
    derivatives need; returns the 3 x 3 matrix for (alpha, beta, gamma) as
    nested lists, or None when a lifetime lies at or below the location.
    Its inverse is the asymptotic covariance; for the location it is only
    meaningful when the shape exceeds 2 (the regular case).
    """
    counts = lifetime_counts(life, column)
    x = F.col("t") - F.lit(float(gamma))
    z = x / F.lit(float(alpha))
    lz = F.log(z)
    w = F.col("w").cast("double")
    b = float(beta)
    row = counts.agg(
        F.sum(w).alias("n"),
        F.count_if(x <= 0).alias("bad"),
        F.sum(w * F.pow(z, F.lit(b))).alias("a"),
        F.sum(w * F.pow(z, F.lit(b)) * lz).alias("b"),
        F.sum(w * F.pow(z, F.lit(b)) * lz * lz).alias("c"),
        F.sum(w / x).alias("d"),
        F.sum(w / (x * x)).alias("e"),
        F.sum(w * F.pow(z, F.lit(b - 1))).alias("g1"),
        F.sum(w * F.pow(z, F.lit(b - 2))).alias("g2"),
        F.sum(w * F.pow(z, F.lit(b - 1)) * lz).alias("h"),
    ).first()
    if row["n"] is None or row["bad"]:
        return None
    n, al = row["n"], float(alpha)
    h_aa = b / al**2 * (n - (b + 1) * row["a"])
    h_bb = -n / b**2 - row["c"]
    h_ab = (-n + row["a"] + b * row["b"]) / al
    h_gg = -(b - 1) * row["e"] - b * (b - 1) / al**2 * row["g2"]
    h_ga = -(b**2) / al**2 * row["g1"]
    h_gb = -row["d"] + row["g1"] / al + b / al * row["h"]
    hess = [[h_aa, h_ab, h_ga], [h_ab, h_bb, h_gb], [h_ga, h_gb, h_gg]]
    return [[-v for v in r] for r in hess]


def loglik_expr(t, alpha, beta, gamma) -> "F.Column":
    """Per-lifetime Weibull log-density at fixed parameters (column)."""
    t, alpha, beta, gamma = as_col(t), as_col(alpha), as_col(beta), as_col(gamma)
    x = t - gamma
    return F.when(
        (x > 0) & (alpha > 0) & (beta > 0),
        F.log(beta) - beta * F.log(alpha) + (beta - 1) * F.log(x) - F.pow(x / alpha, beta),
    )

