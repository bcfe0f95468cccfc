"""Choose features and models: cross-validation, certain gains, and the city's cost tier as a feature."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens import presets
from errorlens.functions.columns import truncate_to_long
from errorlens.operators.quantiles import exact_quantiles
from errorlens.operators.regression import design_factors, factor_of_fewer, merged_factor, squared_error
from errorlens.operators.resampling import bootstrap_gains
from errorlens.operators.scaling import fit_standardizer
from errorlens.operators.split import hash_share
from errorlens.plans import clustering, modeling
from errorlens.plans import preparation as prep
from errorlens.plans.audit import wide
from errorlens.plans.drivers import cost_tiers
from errorlens.plans.workspace import Workspace, workspace

FOLDS = 5
FITTED = [m for m in modeling.MODELS if m not in ("mean_bl", "median_bl")]
TIER_FEATURES = (*presets.SCALED_FEATURES[:5], "cost_tier_scaled")


# --------------------------------------------------------------------------- cross-validation

def fold_rows(ws: Workspace) -> DataFrame:
    """Train and validation sales with their cluster and fold; all sales of a parcel share a fold."""
    def build():
        rows = clustering.clustering_features(ws, prep.dataset(ws).where(F.col("split") != "test"))
        fold = F.floor(FOLDS * hash_share(["parcel_id"], presets.SPLIT_SEED)).cast("int")
        return clustering.kmeans_model(ws).assign(rows).withColumn("fold", fold)

    return ws.persisted("fold_rows", build)


def chosen_clusters(rows: DataFrame, target: str = presets.TARGET) -> list[int | None]:
    """For each fold the cluster whose mean error, on the other folds, lies furthest from their overall mean."""
    sums = rows.groupBy("fold", "cluster").agg(F.count(F.lit(1)).alias("n"), F.sum(target).alias("total")).collect()
    chosen = []
    for fold in range(FOLDS):
        seen: dict[int, tuple] = {}
        for r in sums:
            if r["fold"] != fold:
                n, total = seen.get(r["cluster"], (0, 0.0))
                seen[r["cluster"]] = n + r["n"], total + r["total"]
        overall = sum(t for _, t in seen.values()) / max(1, sum(n for n, _ in seen.values()))
        chosen.append(min(seen, key=lambda c: (-abs(seen[c][1] / seen[c][0] - overall), c), default=None))
    return chosen


def held_out_errors(factors: list[tuple], width: int, fold: int, median: float | None) -> dict[str, float]:
    """Squared error on one fold of each model fitted on the others; no row is read again."""
    others = [f for i, f in enumerate(factors) if i != fold]
    n, held = sum(m for _, m in others), factors[fold][0]
    if n == 0:
        return dict.fromkeys(modeling.MODELS, math.nan)
    factor = merged_factor([r for r, _ in others])
    ols, lassos, polynomials = modeling.factor_fits(factor, n, width)
    fits = {"ols_preds": ols} | {modeling.lasso_name(a): f for a, f in lassos.items()} | {
        modeling.poly_name(d): f for d, f in polynomials.items()}
    out = {"mean_bl": squared_error(held, factor[0, -1] / factor[0, 0]), "median_bl": squared_error(held, median)}
    return out | {name: squared_error(held, fit.intercept, fit.coef) for name, fit in fits.items()}


def cross_validated(ws: Workspace) -> DataFrame:
    rows = fold_rows(ws)
    factors = lambda df, features: design_factors(df, features, presets.TARGET, modeling.MAX_DEGREE, "fold", FOLDS)
    zone = factors(rows, modeling.FEATURES)
    only = [(factor_of_fewer(r, 6, range(5), modeling.MAX_DEGREE), n) for r, n in zone]
    chosen = chosen_clusters(rows)
    marked = {c: factors(clustering.membership(rows, c), clustering.REGRESSION_FEATURES) for c in set(chosen) - {None}}
    sets = {"coastal_cluster": ([marked.get(c, zone) for c in chosen], 6), "coastal_zone": ([zone] * FOLDS, 6),
            "coastal_only": ([only] * FOLDS, 5)}
    others = rows.withColumn("held", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))).where("held != fold")
    medians = {r["held"]: r["quantile"] for r in exact_quantiles(others, [presets.TARGET], [0.5], ["held"]).collect()}
    total = sum(n for _, n in zone)
    scores = []
    for name, (tables, width) in sets.items():
        errors = [held_out_errors(tables[f], width, f, medians.get(f)) for f in range(FOLDS) if zone[f][1]]
        for model in modeling.MODELS:
            rmse = math.sqrt(sum(e[model] for e in errors) / total) if total else None
            won = sum(e[model] < e["mean_bl"] for e in errors)
            scores.append((name, model, None if rmse is None or math.isnan(rmse) else rmse, won))
    best = clustering.best_fitted(scores)[:2]
    return ws.spark.createDataFrame([(*s, s[:2] == best) for s in scores],
                                    "feature_set string, model string, cv_rmse double, folds_won int, best boolean")


def cross_validate_feature_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold cross-validated error of sixteen models on three feature sets, with the best of all."""
    ws = workspace(spark, base_dir)
    return ws.stage("cross_validated", lambda: cross_validated(ws))


# --------------------------------------------------------------------------- certainty

def baseline_gain_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fitted model's gain over the mean baseline on validation sales, with a 95 % interval."""
    pred = modeling.main_predictions(workspace(spark, base_dir)).where(F.col("split") == "validate")
    found = bootstrap_gains(pred, FITTED, "mean_bl")
    return spark.createDataFrame([(*r, None if r[2] is None else r[2] > 0) for r in found],
                                 "model string, gain double, low double, high double, surely_better boolean")


# --------------------------------------------------------------------------- cost tiers

def tiered_rows(ws: Workspace) -> DataFrame:
    """The prepared data set with the scaled cost tier (0, 1 or 2) of each home's city; 1 without a city."""
    def build():
        home = {"parcel_id": F.col("parcelid").cast("string"), "latitude": truncate_to_long("latitude"),
                "longitude": truncate_to_long("longitude"), "home_value": truncate_to_long("taxvaluedollarcnt"),
                "baths": F.col("bathroomcnt"), "beds": F.col("bedroomcnt"),
                "finished_area": truncate_to_long("calculatedfinishedsquarefeet")}
        records = ws.table("properties_2017").where(F.col("propertylandusetypeid") == presets.SINGLE_FAMILY_CODE).select(
            *[c.alias(name) for name, c in home.items()], "regionidcity")
        # A parcel may have several records; these columns tell which one a sale was built from.
        cities = records.groupBy(*home).agg(F.min("regionidcity").alias("regionidcity"))
        code = F.when(F.col("tier") == "low", 0.0).when(F.col("tier") == "high", 2.0).otherwise(1.0)
        rows = (prep.dataset(ws).join(cities, list(home), "left")
                .join(cost_tiers(wide(ws)).select("regionidcity", "tier"), "regionidcity", "left")
                .withColumn("cost_tier", code).drop("regionidcity", "tier"))
        return fit_standardizer(rows.where("split = 'train'"), ["cost_tier"]).apply(rows)

    return ws.persisted("tiered_rows", build)


def cost_tier_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sixteen models with the city's cost tier as a feature, and what the tier gains on validation sales."""
    ws = workspace(spark, base_dir)

    def build():
        rows = tiered_rows(ws)
        suite = modeling.fit_suite(rows, TIER_FEATURES, modeling.split_baselines(ws))
        board = modeling.model_board(modeling.predictions(rows, suite)).collect()
        before = {r["model"]: r["validate_rmse"] for r in clustering.coastal_only_board(ws).collect()}
        gain = lambda r: None if r["validate_rmse"] is None else before[r["model"]] - r["validate_rmse"]
        return spark.createDataFrame([(*r, gain(r)) for r in board],
                                     "model string, train_rmse double, validate_rmse double, train_r2 double, "
                                     "validate_r2 double, validate_gain double")

    return ws.stage("board_cost_tier", build)
