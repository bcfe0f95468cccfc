"""Model jobs: baselines, OLS, lasso, Tweedie and polynomial sweeps, and scores.

The sixteen-model suite (mean and median baselines, OLS, eight lasso
penalties, polynomial degrees 2 to 6) is fitted on the train rows of a
feature set from a single distributed QR pass
(:mod:`errorlens.operators.regression`).  Predictions for the train and
validate rows are computed in one Arrow-batched pass, and all models are
scored by one grouped aggregate.  Only the test rows are never scored.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens import presets
from errorlens.operators.metrics import decomposition, residuals, scoreboard, stable_mean
from errorlens.operators.quantiles import exact_quantiles, widen
from errorlens.operators.regression import (
    LinearFit,
    design_factor,
    expand,
    factor_of_fewer,
    lasso,
    least_squares,
    linear_prediction,
    monomial_plan,
    ridge,
    row_blocks,
    summarize,
    tweedie_fits,
)
from errorlens.plans import preparation as prep
from errorlens.plans.workspace import Workspace, workspace

TARGET = presets.TARGET
FEATURES = presets.SCALED_FEATURES
MAX_DEGREE = max(presets.POLY_DEGREES)


def alpha_text(alpha: float) -> str:
    """Penalty as it appears in model names: 0.0001, ..., 0.1, 1, 10, 100, 1000."""
    return str(int(alpha)) if alpha >= 1 and alpha == int(alpha) else repr(alpha)


def lasso_name(alpha: float) -> str:
    return f"lars_{alpha_text(alpha)}_preds"


def poly_name(degree: int) -> str:
    return f"lm_pf_{degree}_preds"


def tweedie_name(power: int, alpha: float) -> str:
    return f"glm_p{power}a{alpha_text(alpha)}_preds"


MODELS = (["mean_bl", "median_bl", "ols_preds"]
          + [lasso_name(a) for a in presets.ALPHAS]
          + [poly_name(d) for d in presets.POLY_DEGREES])


@dataclass
class Suite:
    """The fitted sixteen-model suite of one feature set."""

    features: tuple[str, ...]
    n_train: int
    factor: np.ndarray
    ols: LinearFit
    lasso: dict[float, LinearFit]
    poly: dict[int, LinearFit]
    baselines: DataFrame  # split, n, mean_bl, median_bl

    def summary(self, terms: int):
        return summarize(self.factor, self.n_train, terms)


def baselines(rows: DataFrame, splits: Sequence[str] = ("train", "validate"),
              own_split: bool = True) -> DataFrame:
    """Mean and median target per split.

    By default each split's baseline comes from its own rows, as the original
    analysis scored them (so the mean baseline has R² = 0 everywhere).  With
    ``own_split=False`` both values are fitted on the train rows and applied
    to every split, which is the held-out baseline a model should beat.
    """
    scored = rows.where(F.col("split").isin(list(splits)))
    counts = scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    source = scored if own_split else rows.where(F.col("split") == "train")
    means = source.groupBy("split").agg(stable_mean(F.col(TARGET)).alias("mean_bl"))
    medians = widen(exact_quantiles(source, [TARGET], [0.5], ["split"]), ["split"],
                    {0.5: "median_bl"})
    fitted = means.join(medians, "split", "left")
    if own_split:
        return counts.join(fitted, "split", "left").select("split", "n", "mean_bl", "median_bl")
    train = fitted.select("mean_bl", "median_bl").collect()
    mean_bl, median_bl = (train[0]["mean_bl"], train[0]["median_bl"]) if train else (None, None)
    return counts.select("split", "n", F.lit(mean_bl).cast("double").alias("mean_bl"),
                         F.lit(median_bl).cast("double").alias("median_bl"))


def factor_fits(factor: np.ndarray, n: int, width: int) -> tuple[LinearFit, dict, dict]:
    """OLS, the lasso fits by penalty and the polynomial fits by degree, from the factor of ``width`` features."""
    first = summarize(factor, n, width)
    plan = monomial_plan(width, MAX_DEGREE)
    terms = {degree: sum(1 for _, _, combo in plan if len(combo) <= degree) for degree in presets.POLY_DEGREES}
    return (least_squares(first), {a: lasso(first, a) for a in presets.ALPHAS},
            {degree: least_squares(summarize(factor, n, k)) for degree, k in terms.items()})


def fit_suite(rows: DataFrame, features: Sequence[str],
              baseline_table: DataFrame | None = None, larger: Suite | None = None) -> Suite:
    """Fit OLS, lasso and polynomial models on the train rows of ``rows``.

    ``baseline_table`` reuses already computed split baselines of the same rows,
    and ``larger`` the factor of a suite on the same complete rows and more features.
    """
    features = tuple(features)
    if larger is None:
        train = rows.where(F.col("split") == "train")
        factor, n = design_factor(train, features, TARGET, MAX_DEGREE)
    else:
        kept = sorted(larger.features.index(c) for c in features)
        features, n = tuple(larger.features[i] for i in kept), larger.n_train
        factor = factor_of_fewer(larger.factor, len(larger.features), kept, MAX_DEGREE)
    ols, fits, poly = factor_fits(factor, n, len(features))
    base = baseline_table if baseline_table is not None else baselines(rows).persist()
    return Suite(features, n, factor, ols, fits, poly, base)


def predictions(rows: DataFrame, suite: Suite, keep: Sequence[str] = ("transaction_id",),
                splits: Sequence[str] = ("train", "validate")) -> DataFrame:
    """Per scored row: the kept columns, split, actuals and the sixteen model columns."""
    feats = list(suite.features)
    plan = monomial_plan(len(feats), MAX_DEGREE)
    linear = [("ols_preds", suite.ols)] + [(lasso_name(a), f) for a, f in suite.lasso.items()]
    poly = [(poly_name(d), f) for d, f in suite.poly.items()]
    keep = list(keep)
    base_cols = keep + ["split", "actuals"]
    inputs = [f"_x{i}" for i in range(len(feats))]
    scored = rows.where(F.col("split").isin(list(splits))).select(
        *keep, "split", F.col(TARGET).alias("actuals"),
        *[F.col(c).cast("double").alias(a) for c, a in zip(feats, inputs)])

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[inputs].to_numpy(dtype=np.float64)
            out = pdf[base_cols].copy()
            for name, fit in linear:
                out[name] = fit.intercept + x @ fit.coef
            found = np.empty((len(pdf), len(poly)))
            for own, block in zip(row_blocks(found), row_blocks(x)):
                cols = expand(block, plan)
                for i, (_, fit) in enumerate(poly):
                    own[:, i] = fit.intercept + cols[:, : fit.terms] @ fit.coef
            for i, (name, _) in enumerate(poly):
                out[name] = found[:, i]
            yield out

    kept_types = ", ".join(f"{c} {scored.schema[c].dataType.simpleString()}" for c in keep)
    model_types = ", ".join(f"`{name}` double" for name, _ in linear + poly)
    schema = f"{kept_types}, split string, actuals double, {model_types}"
    predicted = scored.mapInPandas(predict, schema)
    with_base = predicted.join(F.broadcast(suite.baselines.drop("n")), "split", "left")
    return with_base.select(*keep, "split", "actuals", *[F.col(f"`{m}`") for m in MODELS])


# --------------------------------------------------------------------------- workspace stages

def split_baselines(ws: Workspace) -> DataFrame:
    """Mean and median target per split; the same for every feature set."""
    return ws.stage("baselines", lambda: small_table(baselines(prep.dataset(ws))))


def small_table(df: DataFrame) -> DataFrame:
    """Materialize a small result (a few rows) as a local table, computed once."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def model_board(pred: DataFrame) -> DataFrame:
    """Scores of the sixteen models, computed once; null figures where there are no rows."""
    board = scoreboard(pred, MODELS)
    found = {r["model"]: tuple(r) for r in board.collect()}
    blank = (None,) * (len(board.columns) - 1)
    return pred.sparkSession.createDataFrame([found.get(m, (m, *blank)) for m in MODELS], board.schema)


def main_suite(ws: Workspace) -> Suite:
    return ws.stage("suite_main",
                    lambda: fit_suite(prep.dataset(ws), FEATURES, split_baselines(ws)))


def main_board(ws: Workspace) -> DataFrame:
    return ws.stage("board_main", lambda: model_board(main_predictions(ws)))


def main_predictions(ws: Workspace) -> DataFrame:
    return ws.persisted("predictions_main", lambda: predictions(
        prep.dataset(ws), main_suite(ws), keep=("transaction_id", "home_value_scaled")))


# --------------------------------------------------------------------------- jobs

def baseline_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median prediction error of the train and validate splits."""
    return split_baselines(workspace(spark, base_dir))


def _terms(fit: LinearFit, names: Sequence[str]) -> list[tuple[str, float]]:
    return [("intercept", float(fit.intercept))] + [
        (n, float(w)) for n, w in zip(names, fit.coef)]


def model_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per train and validate sale: actuals and the sixteen models' predictions."""
    return main_predictions(workspace(spark, base_dir))


def ols_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and slopes of least squares on the six scaled features (train rows)."""
    suite = main_suite(workspace(spark, base_dir))
    return spark.createDataFrame(_terms(suite.ols, FEATURES), "term string, coefficient double")


def lasso_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasso coefficients for the eight penalties, with column-norm weighting."""
    suite = main_suite(workspace(spark, base_dir))
    rows = [(float(a), t, c) for a, fit in suite.lasso.items() for t, c in _terms(fit, FEATURES)]
    return spark.createDataFrame(rows, "alpha double, term string, coefficient double")


def model_suite_scoreboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and validate RMSE and R-squared of the sixteen models."""
    return main_board(workspace(spark, base_dir))


def model_error_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """SSE, ESS, TSS, MSE, RMSE and the mean baseline's RMSE per model and split."""
    return decomposition(main_predictions(workspace(spark, base_dir)), MODELS)


def residual_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residuals of every model on the train rows, beside the scaled home value."""
    pred = main_predictions(workspace(spark, base_dir)).where(F.col("split") == "train")
    return residuals(pred, MODELS, ["transaction_id", "home_value_scaled"])


def polynomial_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and validate RMSE of least squares on all monomials up to degree 2..6."""
    board = model_suite_scoreboard(spark, base_dir)
    plan = monomial_plan(len(FEATURES), MAX_DEGREE)
    info = [(poly_name(d), d, 1 + sum(1 for _, _, c in plan if len(c) <= d))
            for d in presets.POLY_DEGREES]
    meta = spark.createDataFrame(info, "model string, degree int, terms bigint")
    return F.broadcast(meta).join(board, "model", "left").select(
        "model", "degree", "terms", "train_rmse", "validate_rmse")


def tweedie_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tweedie fits for powers 0-3 and eight penalties; powers the target forbids are skipped.

    Power 0 is ridge regression (identity link) solved from the shared QR
    factor; powers 1-3 use a log link, and all of their fits share each pass
    over the train rows.  Power 1 needs every train target >= 0 and powers 2
    and 3 need it > 0.  A fit that doesn't converge keeps its best coefficients
    and is named in a warning.
    """
    ws = workspace(spark, base_dir)
    rows = prep.dataset(ws)
    suite = main_suite(ws)
    train = rows.where(F.col("split") == "train")
    y_min = train.agg(F.min(TARGET)).collect()[0][0]
    first = suite.summary(len(FEATURES))
    exprs, records = [], []
    allowed = {power: power == 0 or (y_min is not None and (y_min >= 0 if power == 1 else y_min > 0))
               for power in presets.TWEEDIE_POWERS}
    settings = [(power, alpha) for power in presets.TWEEDIE_POWERS if power and allowed[power] for alpha in presets.ALPHAS]
    fits = dict(zip(settings, tweedie_fits(train, FEATURES, TARGET, settings) if settings else []))
    for power in presets.TWEEDIE_POWERS:
        for alpha in presets.ALPHAS:
            name = tweedie_name(power, alpha)
            records.append((name, power, float(alpha), "fitted" if allowed[power] else "skipped"))
            if power == 0:
                exprs.append(linear_prediction(ridge(first, alpha), FEATURES).alias(name))
            elif allowed[power]:
                exprs.append(F.exp(linear_prediction(fits[power, alpha], FEATURES)).alias(name))
    open_fits = [tweedie_name(*setting) for setting, fit in fits.items() if not fit.converged]
    if open_fits:
        warnings.warn(f"not converged: {', '.join(open_fits)}", stacklevel=2)
    meta = spark.createDataFrame(records, "model string, power int, alpha double, status string")
    if not exprs:
        return meta.select("*", F.lit(None).cast("double").alias("train_rmse"),
                           F.lit(None).cast("double").alias("validate_rmse"))
    scored = rows.where(F.col("split").isin("train", "validate")).select(
        "split", F.col(TARGET).alias("actuals"), *exprs)
    board = scoreboard(scored, [r[0] for r in records if r[3] == "fitted"])
    return meta.join(board.select("model", "train_rmse", "validate_rmse"), "model", "left")


BASELINE_PREDICTIONS_SQL = prep._DATASET_CTES + """
SELECT split, count(*) AS n, avg(prediction_error) AS mean_bl,
       quantile_cont(prediction_error, 0.5) AS median_bl
FROM ds WHERE split IN ('train', 'validate') GROUP BY split
"""
