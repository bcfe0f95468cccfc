"""Certainty of a model's gain over a baseline, by a bootstrap in one pass over the rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errorlens.operators.metrics import quoted

DRAWS = 2000
#: Chances of 0, 1, 2, ... copies of a row in a draw, added up.
_COPIES = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 20)]))


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def drawn_copies(keys: np.ndarray, rows: np.ndarray, draws: int) -> np.ndarray:
    """How often each draw takes each key, of which there are so many equal rows (Poisson numbers).

    The keys alone decide, so the same rows are drawn alike in every partitioning.
    """
    numbers = _scrambled(np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    share = (_scrambled(keys[:, None] ^ numbers) >> np.uint64(11)) / 2.0**53
    out = np.searchsorted(_COPIES, share, side="right").astype(np.float64)
    for i in np.flatnonzero(rows > 1):
        out[i] = np.random.default_rng(int(keys[i])).poisson(rows[i], draws)
    return out


def bootstrap_gains(pred: DataFrame, models: Sequence[str], baseline: str, label: str = "actuals",
                    draws: int = DRAWS, level: float = 0.95) -> list[tuple]:
    """(model, gain, low, high) per model; gain is the baseline's root mean square error less the model's.

    low and high bound the middle ``level`` of the gains over ``draws`` draws of the
    rows with replacement.  Every row takes part in each draw a Poisson number of
    times, so one pass serves all draws and models, and only their sums reach the
    driver.  All figures are None without rows.
    """
    scored = [baseline, *models]
    errors = [(F.col(label) - quoted(m)).alias(f"e{i}") for i, m in enumerate(scored)]
    kept = pred.where(F.col(label).isNotNull()).withColumn("_key", F.xxhash64(*[quoted(c) for c in pred.columns]))
    columns = [f"e{i}" for i in range(len(scored))]
    rows = kept.select("_key", *errors).groupBy("_key", *columns).agg(F.count(F.lit(1)).alias("_rows"))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((draws + 1, len(columns) + 1))
        for pdf in batches:
            for at in range(0, len(pdf), 1000):
                part = pdf.iloc[at : at + 1000]
                n = part["_rows"].to_numpy()
                copies = drawn_copies(part["_key"].to_numpy().view(np.uint64), n, draws)
                squares = np.hstack([part[columns].to_numpy(np.float64) ** 2, np.ones((len(part), 1))])
                total += np.hstack([n[:, None], copies]).T @ squares
        yield pd.DataFrame(total, columns=[*columns, "n"]).assign(draw=np.arange(draws + 1))

    schema = ", ".join(f"{c} double" for c in [*columns, "n"]) + ", draw long"
    found = rows.mapInPandas(sums, schema).groupBy("draw").agg(*[F.sum(c).alias(c) for c in [*columns, "n"]]).orderBy("draw").collect()
    if not found or not found[0]["n"]:
        return [(m, None, None, None) for m in models]
    table = np.array([r[1:] for r in found if r["n"]])
    error = np.sqrt(table[:, :-1] / table[:, -1:])
    gains = error[:, :1] - error[:, 1:]
    gains[np.abs(gains) < 1e-13 * error[:, :1]] = 0.0  # equal predictions, summed in another order
    low, high = np.quantile(gains[1:], [(1 - level) / 2, (1 + level) / 2], axis=0)
    return [(m, float(gains[0, i]), float(low[i]), float(high[i])) for i, m in enumerate(models)]
