"""Scores of prediction columns: RMSE and R-squared per split, error
decompositions and residuals.

All models of a prediction table are scored by one grouped aggregate over
the table (one scan, partial aggregation map-side); the per-split results
are reshaped afterwards.  The total sum of squares is summed around each
split's order-independent mean in the same aggregate as every model's
squared error, so a model that predicts exactly that mean scores R² = 0
and never beats the mean baseline, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str):
    """Column by exact name; model names such as ``lars_0.1_preds`` contain dots."""
    return F.col(f"`{name}`")


def stable_mean(c):
    """Mean whose value does not depend on row order or partitioning.

    The sum is taken in exact decimal arithmetic (18 decimal places), so
    every job that averages the same rows gets the same double.
    """
    return F.avg(c.cast("decimal(38,18)")).cast("double")


def split_means(pred: DataFrame, label: str, split: str) -> dict:
    """Order-independent mean of the label per split (a few numbers)."""
    rows = pred.where(F.col(label).isNotNull()).groupBy(split).agg(
        stable_mean(F.col(label).cast("double")).alias("m")).collect()
    return {r[split]: r["m"] for r in rows}


def _per_split(pred: DataFrame, models: Sequence[str], label: str, split: str) -> DataFrame:
    y = F.col(label).cast("double")
    means = split_means(pred, label, split)
    ybar = F.lit(None).cast("double")
    for key, m in means.items():
        ybar = F.when(F.col(split) == F.lit(key), F.lit(m)).otherwise(ybar)
    dev = y - ybar
    aggs = [F.count(F.lit(1)).alias("n"), F.first(ybar).alias("ybar"),
            F.sum(dev * dev).alias("sst")]
    for i, m in enumerate(models):
        e = y - quoted(m).cast("double")
        aggs += [F.sum(e * e).alias(f"sse{i}"), F.avg(quoted(m)).alias(f"mh{i}"),
                 F.var_pop(quoted(m)).alias(f"vh{i}")]
    wide = pred.where(F.col(label).isNotNull()).groupBy(split).agg(*aggs)
    stacked = wide.select(split, "n", "ybar", "sst", F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(f"sse{i}").alias("sse"),
                 F.col(f"mh{i}").alias("mh"), F.col(f"vh{i}").alias("vh"))
        for i, m in enumerate(models)])).alias("_m"))
    n = F.col("n").cast("double")
    return stacked.select(
        F.col(split).alias("split"), "_m.model", "n", "_m.sse", "sst",
        (n * (F.col("_m.vh") + (F.col("_m.mh") - F.col("ybar")) * (F.col("_m.mh") - F.col("ybar")))
         ).alias("ess"))


def r_squared(sse, sst):
    """1 - SSE/SST; for a constant target 1 for an exact fit and 0 otherwise."""
    return F.when(sst > 0, F.lit(1.0) - sse / sst).when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))


def scoreboard(pred: DataFrame, models: Sequence[str], label: str = "actuals",
               split: str = "split", splits: Sequence[str] = ("train", "validate")) -> DataFrame:
    """One row per model: ``<split>_rmse`` and ``<split>_r2`` for each split."""
    long = _per_split(pred, models, label, split).select(
        "split", "model", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        r_squared(F.col("sse"), F.col("sst")).alias("r2"))
    cols = [F.max(F.when(F.col("split") == s, F.col(k))).alias(f"{s}_{k}")
            for k in ("rmse", "r2") for s in splits]
    return long.groupBy("model").agg(*cols).select(
        "model", *[f"{s}_rmse" for s in splits], *[f"{s}_r2" for s in splits])


def decomposition(pred: DataFrame, models: Sequence[str], label: str = "actuals",
                  split: str = "split") -> DataFrame:
    """Per model and split: SSE, ESS, TSS = ESS + SSE, MSE, RMSE, the mean
    baseline's RMSE and whether the model beats it (strictly lower RMSE).

    ESS = sum (yhat - ybar)^2 is computed as n * (var(yhat) + (mean(yhat) - ybar)^2),
    which avoids subtracting large sums.
    """
    long = _per_split(pred, models, label, split)
    mse = F.col("sse") / F.col("n")
    base = F.sqrt(F.col("sst") / F.col("n"))
    return long.select(
        "model", "split", "sse", "ess", (F.col("ess") + F.col("sse")).alias("tss"),
        mse.alias("mse"), F.sqrt(mse).alias("rmse"), base.alias("baseline_rmse"),
        (F.sqrt(mse) < base).alias("beats_baseline"))


def held_out_score(pred: DataFrame, model: str, label: str = "actuals",
                   split: str = "split") -> DataFrame:
    """Per split: rows, rmse and r2 of one model, and the RMSE of the split's own mean."""
    return _per_split(pred, [model], label, split).select(
        "split", "n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        r_squared(F.col("sse"), F.col("sst")).alias("r2"),
        F.sqrt(F.col("sst") / F.col("n")).alias("baseline_rmse"))


def residuals(pred: DataFrame, models: Sequence[str], keep: Sequence[str],
              label: str = "actuals") -> DataFrame:
    """Long table: one row per input row and model with actual, prediction, residual."""
    stacked = pred.select(*keep, F.col(label).alias("actual"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), quoted(m).cast("double").alias("prediction"))
        for m in models])).alias("_m"))
    return stacked.select(*keep[:1], "_m.model", *keep[1:], "actual", "_m.prediction",
                          (F.col("actual") - F.col("_m.prediction")).alias("residual"))
