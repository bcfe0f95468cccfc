"""Least-squares family fits from one distributed QR factorization.

The design [1, monomials of the features up to ``max_degree``, y] is reduced
to its upper-triangular factor R with a tall-skinny QR (TSQR): every
partition factors its own rows batch by batch with Householder QR, and the
per-partition factors are merged in a tree of further QR steps, each
merge stacking at most ``fanout`` factors.  Only R, a d x d matrix whose
size depends on the number of terms and never on the number of rows, comes
back to the Spark driver.

Monomials are in graded order (all degree-1 terms, then degree 2, ...), so
the leading block of R is the factor of every lower-degree design: one pass
serves OLS, every polynomial degree, the lasso and ridge fits.  Because the
first column is the constant, the block after it is the factor of the
centred design, which gives minimum-norm least squares on centred data
(the intercept is fitted separately) and the centred Gram matrix for the
penalised fits.  Working from R rather than from X'X keeps the condition
number of the data instead of squaring it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FANOUT = 8
# Largest total size of per-partition factors merged directly on the Spark driver.
_DRIVER_MERGE_BYTES = 256 * 1024 * 1024
# A task holds the monomials of so many rows at once, however many a batch has.
DESIGN_ROWS = 2048


# --------------------------------------------------------------------------- monomials

def monomial_plan(n_features: int, max_degree: int) -> list[tuple[int, int, tuple]]:
    """Monomials of total degree 1..max_degree in graded order.

    Each entry is (parent, variable, exponents): the monomial equals the
    monomial at index ``parent`` (or 1 when parent is -1) times feature
    ``variable``.
    """
    plan: list[tuple[int, int, tuple]] = []
    index: dict[tuple, int] = {}
    for degree in range(1, max_degree + 1):
        for combo in combinations_with_replacement(range(n_features), degree):
            parent = -1 if degree == 1 else index[combo[:-1]]
            index[combo] = len(plan)
            plan.append((parent, combo[-1], combo))
    return plan


def expand(x: np.ndarray, plan: list[tuple[int, int, tuple]]) -> np.ndarray:
    """Columns of all monomials of ``plan`` for the rows of ``x``."""
    out = np.empty((x.shape[0], len(plan)), dtype=np.float64)
    for i, (parent, var, _) in enumerate(plan):
        out[:, i] = x[:, var] if parent < 0 else out[:, parent] * x[:, var]
    return out


def row_blocks(values: np.ndarray) -> list[np.ndarray]:
    """The rows of ``values`` in order, at most DESIGN_ROWS at a time."""
    return [values[at : at + DESIGN_ROWS] for at in range(0, len(values), DESIGN_ROWS)]


# --------------------------------------------------------------------------- TSQR

def _r_rows(r: np.ndarray, part: int, block: int) -> pd.DataFrame:
    return pd.DataFrame({"part": np.full(r.shape[0], part, dtype=np.int64),
                         "block": np.full(r.shape[0], block, dtype=np.int64), "vals": list(r)})


def merged_factor(factors: Sequence[np.ndarray]) -> np.ndarray:
    """The factor of all rows behind several factors of the same design."""
    return np.linalg.qr(np.vstack(factors), mode="r")


def design_factors(df: DataFrame, features: Sequence[str], label: str, max_degree: int = 1,
                   part: str | None = None, parts: int = 1) -> list[tuple[np.ndarray, int]]:
    """R of [1, monomials(features), label] and the row count, for each of ``parts`` parts.

    The column ``part`` numbers a row's part from 0.  All parts come from one pass.
    Rows with a null feature or label are left out.
    """
    from pyspark import TaskContext

    features = list(features)
    plan = monomial_plan(len(features), max_degree)
    width = len(plan) + 2
    number = F.lit(0) if part is None else F.col(part)
    rows = df.select(number.cast("double").alias("_part"), *[F.col(c).cast("double") for c in features],
                     F.col(label).cast("double")).na.drop()

    def factor_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, np.ndarray] = {}
        for pdf in batches:
            values = pdf.to_numpy(dtype=np.float64)
            for own in np.unique(values[:, 0]) if len(values) else ():
                for chosen in row_blocks(values[values[:, 0] == own, 1:]):
                    x, y = chosen[:, :-1], chosen[:, -1:]
                    design = np.hstack([np.ones((len(chosen), 1)), expand(x, plan), y])
                    found[int(own)] = merged_factor([found.get(int(own), np.zeros((0, width))), design])
        for own, r in found.items():
            yield _r_rows(r, own, TaskContext.get().partitionId())

    schema = "part long, block long, vals array<double>"
    blocks = rows.rdd.getNumPartitions()
    cores = df.sparkSession.sparkContext.defaultParallelism
    if blocks < cores:
        # Few large partitions would factor on few cores; the factor does not
        # depend on how rows are spread, so spread them over all cores.
        rows = rows.repartition(cores)
        blocks = cores
    level = rows.mapInPandas(factor_partition, schema)
    blocks = max(1, blocks)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        r = merged_factor([np.vstack(pdf["vals"].to_numpy())])
        return _r_rows(r, int(pdf["part"].iloc[0]), int(pdf["block"].iloc[0]) // _FANOUT)

    while blocks > 1 and parts * blocks * width * width * 8 > _DRIVER_MERGE_BYTES:
        level = level.groupBy(
            "part", (F.col("block") / F.lit(_FANOUT)).cast("long").alias("_g")).applyInPandas(
            lambda key, pdf: merge(pdf), schema)
        blocks = (blocks + _FANOUT - 1) // _FANOUT
    stacked: list[list] = [[] for _ in range(parts)]
    for row in level.collect():
        stacked[row["part"]].append(np.asarray(row["vals"]))
    out = []
    for own in stacked:
        # The constant column has norm sqrt(n), so the first pivot gives the row count.
        r = merged_factor([*own, np.zeros((width, width))])
        out.append((r, int(round(r[0, 0] ** 2))))
    return out


def design_factor(df: DataFrame, features: Sequence[str], label: str,
                  max_degree: int = 1) -> tuple[np.ndarray, int]:
    """R of [1, monomials(features), label] over the rows of ``df``, and the row count.

    Rows with a null feature or label are left out.
    """
    return design_factors(df, features, label, max_degree)[0]


def squared_error(r: np.ndarray, intercept: float, coef: Sequence[float] = ()) -> float:
    """Sum of squared errors of a linear fit on the rows behind a factor, without reading them."""
    fit = np.zeros(r.shape[1])
    fit[0], fit[1 : 1 + len(coef)], fit[-1] = intercept, coef, -1.0
    return float(np.sum((r @ fit) ** 2))


def factor_of_fewer(r: np.ndarray, n_features: int, kept: Sequence[int], max_degree: int) -> np.ndarray:
    """The factor of the design on some of its features, from the factor on all ``n_features``.

    The monomials of fewer features are columns of the larger design, so no row is read again.
    """
    place = {combo: i for i, (_, _, combo) in enumerate(monomial_plan(n_features, max_degree))}
    columns = [1 + place[tuple(kept[v] for v in combo)] for _, _, combo in monomial_plan(len(kept), max_degree)]
    return np.linalg.qr(r[:, [0, *columns, -1]], mode="r")


# --------------------------------------------------------------------------- fits

@dataclass
class LinearFit:
    """Intercept and slopes on some columns of the monomial design."""

    intercept: float
    coef: np.ndarray
    terms: int  # number of monomial columns used (without the constant)
    rank: int = 0
    train_sse: float = float("nan")
    converged: bool = True  # False where an iterative fit ran out of passes


@dataclass
class FactorSummary:
    """Centred statistics read off the design factor for the first ``p`` terms."""

    n: int
    x_mean: np.ndarray
    y_mean: float
    rc: np.ndarray   # factor of the centred design block
    cy: np.ndarray   # Q' y on that block
    tail: float      # squared norm of the centred y not explained by the block

    @property
    def gram(self) -> np.ndarray:
        return self.rc.T @ self.rc

    @property
    def xty(self) -> np.ndarray:
        return self.rc.T @ self.cy


def summarize(r: np.ndarray, n: int, p: int) -> FactorSummary:
    """Statistics of the first ``p`` monomial columns from the full factor ``r``."""
    lead = r[0, 0]
    if n == 0 or lead == 0:
        return FactorSummary(n, np.zeros(p), float("nan"), np.zeros((p, p)), np.zeros(p), 0.0)
    x_mean = r[0, 1:p + 1] / lead
    y_mean = r[0, -1] / lead
    rc = r[1:p + 1, 1:p + 1]
    cy = r[1:p + 1, -1]
    tail = float(np.sum(r[p + 1:, -1] ** 2))
    return FactorSummary(n, x_mean, float(y_mean), rc, cy, tail)


# Singular values below this share of the largest are rounding errors of dependent
# columns. The factor has as many rows as columns, so the table's row count is no part of it.
RANK_CUT = 1e-12


def least_squares(s: FactorSummary, rcond: float = RANK_CUT) -> LinearFit:
    """Minimum-norm least squares on the centred design, intercept fitted separately."""
    p = s.rc.shape[0]
    if s.n == 0:
        return LinearFit(float("nan"), np.full(p, np.nan), p)
    u, sv, vt = np.linalg.svd(s.rc)
    cut = rcond * (sv[0] if sv.size else 0.0)
    keep = sv > cut
    proj = u.T @ s.cy
    w = vt[keep].T @ (proj[keep] / sv[keep])
    resid = s.rc @ w - s.cy
    sse = float(resid @ resid) + s.tail
    b = s.y_mean - float(s.x_mean @ w)
    return LinearFit(b, w, p, int(keep.sum()), sse)


def lasso(s: FactorSummary, alpha: float, tol: float = 1e-15,
          max_sweeps: int = 100_000) -> LinearFit:
    """(1/2n)||y - b - Xw||^2 + alpha * sum_j s_j |w_j|, s_j the centred column norm.

    Coordinate descent on the centred Gram matrix, to machine precision.
    A column with s_j = 0 gets w_j = 0.
    """
    g, q, n = s.gram, s.xty, float(s.n)
    p = g.shape[0]
    norms = np.sqrt(np.clip(np.diag(g), 0.0, None))
    w = np.zeros(p)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            if g[j, j] <= 0:
                w[j] = 0.0
                continue
            rho = q[j] - g[j] @ w + g[j, j] * w[j]
            thresh = n * alpha * norms[j]
            new = np.sign(rho) * max(abs(rho) - thresh, 0.0) / g[j, j]
            biggest = max(biggest, abs(new - w[j]) * max(norms[j], 1e-300))
            w[j] = new
        if biggest <= tol * max(1.0, float(np.sqrt(max(s.tail, 0.0) + q @ q))):
            break
    b = s.y_mean - float(s.x_mean @ w)
    return LinearFit(b, w, p)


def ridge(s: FactorSummary, alpha: float) -> LinearFit:
    """(1/2n)||y - b - Xw||^2 + (alpha/2)||w||^2, intercept unpenalised."""
    p = s.rc.shape[0]
    if s.n == 0:
        return LinearFit(float("nan"), np.full(p, np.nan), p)
    a = s.gram / s.n + alpha * np.eye(p)
    w = np.linalg.lstsq(a, s.xty / s.n, rcond=None)[0]
    return LinearFit(s.y_mean - float(s.x_mean @ w), w, p)


def _tweedie_sums(fits: list[tuple[int, float, np.ndarray]]):
    """Per partition and open fit (number, power, coefficients): loss, slope and curvature."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {number: 0.0 for number, _, _ in fits}
        for pdf in batches:
            values = pdf.to_numpy(dtype=np.float64)
            x, y = np.hstack([np.ones((len(values), 1)), values[:, :-1]]), values[:, -1]
            for number, power, beta in fits:
                eta = x @ beta
                with np.errstate(over="ignore", invalid="ignore"):
                    part = lambda k: eta if k == 0 else np.exp(k * eta) / k
                    loss = part(2 - power) - y * part(1 - power)
                    slope = np.exp((2 - power) * eta) - y * np.exp((1 - power) * eta)
                    bend = (2 - power) * np.exp((2 - power) * eta) - (1 - power) * y * np.exp((1 - power) * eta)
                    curve = x.T @ (x * bend[:, None])
                    totals[number] = totals[number] + np.concatenate([[loss.sum()], x.T @ slope, curve.ravel()])
        out = [(number, *total) for number, total in totals.items() if np.ndim(total)]
        if out:
            yield pd.DataFrame(out)

    return sums


def tweedie_fits(df: DataFrame, features: Sequence[str], label: str, settings: Sequence[tuple[float, float]],
                 max_iter: int = 100, tol: float = 1e-10) -> list[LinearFit]:
    """Log-link Tweedie fits for several (power, alpha), each the least of
    half the mean deviance + (alpha/2)||w||^2.

    All fits that are still open share each pass over the rows, which sums their
    loss, slope and curvature at the next trial point; only those fixed-size
    sums reach the driver.  Steps are Newton's, turned downhill where the loss
    curves the other way, as it can for powers above 2.  A trial that doesn't lower the loss is
    halved, so no fit runs away.  ``converged`` tells whether the last step was
    negligible within ``max_iter`` passes.  Rows with a null feature or label are
    left out; without any, coefficients are NaN.
    """
    p = len(features)
    rows = df.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double").alias("_y")).na.drop()
    n, y_mean = rows.agg(F.count(F.lit(1)), F.avg("_y")).first()
    if n == 0:
        return [LinearFit(float("nan"), np.full(p, np.nan), p, converged=False) for _ in settings]
    start = np.zeros(p + 1)
    start[0] = np.log(y_mean) if y_mean > 0 else 0.0
    reached, trial = [start] * len(settings), [start] * len(settings)
    least, done = [np.inf] * len(settings), [False] * len(settings)
    columns = ["loss", *[f"s{i}" for i in range(p + 1)], *[f"c{i}" for i in range((p + 1) ** 2)]]
    schema = "fit long, " + ", ".join(f"{c} double" for c in columns)
    for _ in range(max_iter):
        still = [(i, settings[i][0], trial[i]) for i in range(len(settings)) if not done[i]]
        if not still:
            break
        found = {r[0]: np.array(r[1:]) / n for r in rows.mapInPandas(_tweedie_sums(still), schema).groupBy(
            "fit").agg(*[F.sum(c) for c in columns]).collect()}
        for i, _, _ in still:
            penalty = np.full(p + 1, settings[i][1])
            penalty[0] = 0.0
            loss = found[i][0] + penalty @ trial[i] ** 2 / 2
            if not loss <= least[i] + 1e-13 * max(1.0, abs(least[i])):  # infinite and NaN ones too
                trial[i] = (reached[i] + trial[i]) / 2
                continue
            least[i], reached[i] = loss, trial[i]
            slope = found[i][1 : p + 2] + penalty * trial[i]
            curve = found[i][p + 2 :].reshape(p + 1, p + 1) + np.diag(penalty)
            bends, axes = np.linalg.eigh(curve)
            bends = np.abs(bends)
            known = bends > RANK_CUT * bends.max()  # dependent columns leave the rest open
            step = -axes[:, known] @ ((axes[:, known].T @ slope) / bends[known])
            trial[i] = trial[i] + step
            done[i] = bool(np.abs(step).max() <= tol * max(1.0, np.abs(trial[i]).max()))
    ends = [t if ok else r for t, r, ok in zip(trial, reached, done)]
    return [LinearFit(float(b[0]), b[1:], p, converged=ok) for b, ok in zip(ends, done)]


def tweedie_irls(df: DataFrame, features: Sequence[str], label: str, power: float, alpha: float) -> LinearFit:
    """A single log-link Tweedie fit (see ``tweedie_fits``)."""
    return tweedie_fits(df, features, label, [(power, alpha)])[0]


def linear_prediction(fit: LinearFit, features: Sequence[str]):
    """JVM-side prediction column b + sum w_j x_j for a degree-1 fit."""
    expr = F.lit(float(fit.intercept))
    for w, c in zip(fit.coef, features):
        expr = expr + F.lit(float(w)) * F.col(c).cast("double")
    return expr
