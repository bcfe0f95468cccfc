"""k-means clustering with many starts in one pass, reproducible numbering
and SQL assignment.

Every start draws its centres by k-means++ from all rows: each pass over the
table adds one centre to all starts, so a small, distant group is as likely
to get a centre as in a table that fits one machine.  A few Lloyd iterations
on a bounded sample then only shorten the way; the iterations that follow run
on all rows, for all starts together: in one Spark job each partition assigns
its rows under every start and emits partial sums, and a grouped sum returns
the new centres.  A centre that loses all its rows moves to the row furthest
from its own centre.  A start that could not reach the lowest cost so far in
``PATIENCE`` passes, if each gained as much as its last one, is given up.  The
start with the lowest cost is kept and each of its
centres is the mean of the rows assigned to it.  Clusters are renumbered by
their centres in ascending order.  Assignment of any table is a JVM-side
expression: nearest centre wins, ties to the lower number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Passes, as good as its last one, in which a start must be able to catch up with the best.
PATIENCE = 20


@dataclass
class KMeansFit:
    """Fitted centres (k x d) over named feature columns."""

    features: tuple[str, ...]
    centres: np.ndarray
    cost: float

    def nearest(self) -> Column:
        """Index of the nearest centre, ties to the lower index."""
        return nearest_centre(self.features, self.centres)

    def assign(self, df: DataFrame, name: str = "cluster") -> DataFrame:
        tmp = f"_{name}_distances"
        with_d = df.withColumn(tmp, distances(self.features, self.centres))
        return with_d.withColumn(name, argmin(F.col(tmp))).drop(tmp)


def squared_distance(features: Sequence[str], centre: np.ndarray) -> Column:
    expr = None
    for j, name in enumerate(features):
        d = F.col(name) - F.lit(float(centre[j]))
        expr = d * d if expr is None else expr + d * d
    return expr


def distances(features: Sequence[str], centres: np.ndarray) -> Column:
    """Array of squared distances to every centre; without centres one null."""
    if not len(centres):
        return F.array(F.lit(None).cast("double"))
    return F.array(*[squared_distance(features, c) for c in centres])


def argmin(dists: Column) -> Column:
    """0-based index of the smallest element, the first one on ties."""
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    return argmin(distances(features, centres))


def _to_each(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of every row to every centre."""
    diff = x[:, None, :] - centres[None, :, :]
    return (diff * diff).sum(axis=2)


def drawn_centres(rows: DataFrame, features: Sequence[str], k: int, seed: int,
                  starts: int) -> np.ndarray:
    """k-means++ centres (starts x k x d) drawn from all rows, one pass per centre.

    Each row waits for an exponential time at the rate of its squared distance
    to the centres so far, and the first row of all is the next centre; that is
    a draw in proportion to the rates.  Fewer than k distinct rows give one
    centre each, and an empty table gives none.
    """
    feats, d = list(features), len(features)
    centres = np.empty((starts, 0, d))
    for step in range(k):
        def first_rows(batches, centres=centres, step=step):
            rng = np.random.default_rng([seed, step, TaskContext.get().partitionId()])
            first, points = np.full(starts, np.inf), np.zeros((starts, d))
            for pdf in batches:
                x = pdf.to_numpy(dtype=np.float64)
                for s in range(starts if len(x) else 0):
                    rate = _to_each(x, centres[s]).min(axis=1) if step else np.ones(len(x))
                    with np.errstate(divide="ignore"):
                        wait = -np.log(rng.uniform(1e-300, 1.0, len(x))) / rate
                    at = int(wait.argmin())
                    if wait[at] < first[s]:
                        first[s], points[s] = wait[at], x[at]
            found = np.flatnonzero(np.isfinite(first))
            if len(found):
                yield pd.DataFrame({"s": found, "wait": first[found], "point": list(points[found])})

        drawn = rows.select(*feats).mapInPandas(
            first_rows, "s int, wait double, point array<double>").groupBy("s").agg(
            F.min_by("point", "wait").alias("point")).collect()
        if len(drawn) < starts:
            break
        new = np.array([r["point"] for r in sorted(drawn, key=lambda r: r["s"])])
        centres = np.concatenate([centres, new[:, None, :]], axis=1)
    return centres


def local_lloyd(points: np.ndarray, centres: np.ndarray, max_iter: int = 100,
                tol: float = 1e-9) -> np.ndarray:
    """Lloyd iterations on the (bounded) sample, to start close to an optimum.

    Only a starting point: the iterations over all rows finish convergence.
    """
    centres = centres.copy()
    k, d = centres.shape
    norms = (points * points).sum(axis=1)[:, None]
    for _ in range(max_iter):
        dist = norms - 2.0 * points @ centres.T + (centres * centres).sum(axis=1)[None, :]
        lab = dist.argmin(axis=1)
        counts = np.bincount(lab, minlength=k)
        sums = np.stack([np.bincount(lab, weights=points[:, j], minlength=k) for j in range(d)],
                        axis=1)
        new = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        moved = float(np.max(np.abs(new - centres)))
        centres = new
        if moved <= tol * max(1.0, float(np.max(np.abs(centres)))):
            break
    return centres


def refining_sample(rows: DataFrame, features: Sequence[str], n: int, sample_rows: int,
                   seed: int) -> np.ndarray:
    """At most about ``sample_rows`` rows drawn uniformly with a fixed seed."""
    fraction = min(1.0, 2.0 * sample_rows / max(n, 1))
    picked = rows.sample(withReplacement=False, fraction=fraction, seed=seed) if fraction < 1 else rows
    points = np.array([[r[c] for c in features] for r in picked.collect()], dtype=float)
    if len(points) > sample_rows:
        keep = np.random.default_rng(seed).choice(len(points), sample_rows, replace=False)
        points = points[np.sort(keep)]
    return points


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int, starts: int = 10,
               max_iter: int = 300, sample_rows: int = 20_000, tol: float = 1e-7) -> KMeansFit:
    """Lowest-cost of ``starts`` k-means runs on the rows of ``df``, renumbered.

    Fewer than k distinct rows give one cluster each; no complete row gives none.
    """
    features = tuple(features)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in features]).na.drop()
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = drawn_centres(rows, features, k, seed, starts)
        k = centres.shape[1]
        if k == 0:
            return KMeansFit(features, centres[0], 0.0)
        sample = refining_sample(rows, features, rows.count(), sample_rows, seed)
        if len(sample):
            centres = np.stack([local_lloyd(sample, c) for c in centres])
        active = list(range(starts))
        costs = np.full(starts, np.inf)
        for _ in range(max_iter):
            means, cost, furthest = _lloyd_step(rows, features, centres, active)
            lowest = min([*cost.values(), *costs[np.isfinite(costs)]])
            still = []
            for s in active:
                new = np.array([means.get((s, c), centres[s][c]) for c in range(k)])
                empty = [c for c in range(k) if (s, c) not in means]
                if empty:
                    new[empty[0]] = furthest[s][1]
                moved = np.max(np.abs(new - centres[s]))
                gain = costs[s] - cost[s]
                costs[s] = cost[s]
                centres[s] = new
                hopeless = cost[s] - PATIENCE * gain > lowest
                if empty or not hopeless and moved > tol * max(1.0, float(np.max(np.abs(new)))):
                    still.append(s)
            active = still
            if not active:
                break
        best = int(np.argmin(costs))
        fit = polish(rows, KMeansFit(features, centres[best], float(costs[best])))
        order = sorted(range(k), key=lambda i: tuple(fit.centres[i]))
        return KMeansFit(features, fit.centres[order], fit.cost)
    finally:
        rows.unpersist()


def _lloyd_step(rows: DataFrame, features: Sequence[str], centres: np.ndarray,
                active: list[int]):
    """One pass for every active start: cluster means, cost, and the furthest row.

    The centres travel with the function, so the plan does not change between
    iterations and nothing is recompiled.
    """
    feats = list(features)
    k, d = centres.shape[1], centres.shape[2]
    chosen = centres[active]

    def partial_sums(batches):
        sums = np.zeros((len(active), k, d))
        counts, cost = np.zeros((len(active), k)), np.zeros((len(active), k))
        far, point = np.full(len(active), -1.0), np.zeros((len(active), d))
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64)
            for i in range(len(active) if len(x) else 0):
                dist = _to_each(x, chosen[i])
                lab, near = dist.argmin(axis=1), dist.min(axis=1)
                counts[i] += np.bincount(lab, minlength=k)
                cost[i] += np.bincount(lab, near, k)
                for j in range(d):
                    sums[i, :, j] += np.bincount(lab, x[:, j], k)
                at = int(near.argmax())
                if near[at] > far[i]:
                    far[i], point[i] = near[at], x[at]
        out = [(active[i], c, counts[i, c], cost[i, c], far[i], point[i], *sums[i, c])
               for i in range(len(active)) for c in range(k) if counts[i, c] > 0]
        yield pd.DataFrame(out, columns=["s", "c", "n", "cost", "far", "point",
                                         *[f"x{j}" for j in range(d)]])

    schema = ("s int, c int, n double, cost double, far double, point array<double>, "
              + ", ".join(f"x{j} double" for j in range(d)))
    got = rows.select(*feats).mapInPandas(partial_sums, schema).groupBy("s", "c").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("cost"),
        F.max(F.struct("far", "point")).alias("furthest"),
        *[F.sum(f"x{j}").alias(f"x{j}") for j in range(d)]).collect()
    means, cost, furthest = {}, dict.fromkeys(active, 0.0), dict.fromkeys(active, (-1.0, None))
    for r in got:
        means[r["s"], r["c"]] = np.array([r[f"x{j}"] for j in range(d)]) / r["n"]
        cost[r["s"]] += r["cost"]
        furthest[r["s"]] = max(furthest[r["s"]], tuple(r["furthest"]), key=lambda f: f[0])
    return means, cost, furthest


def polish(rows: DataFrame, fit: KMeansFit, steps: int = 20) -> KMeansFit:
    """Replace centres by the means of the rows the SQL assignment gives them, until stable."""
    for _ in range(steps):
        got = fit.assign(rows, "_c").groupBy("_c").agg(
            *[F.avg(f).alias(f"m{j}") for j, f in enumerate(fit.features)]).collect()
        new = fit.centres.copy()
        for r in got:
            new[r["_c"]] = [r[f"m{j}"] for j in range(len(fit.features))]
        if np.allclose(new, fit.centres, rtol=0, atol=1e-12):
            return fit
        fit = KMeansFit(fit.features, new, fit.cost)
    return fit
