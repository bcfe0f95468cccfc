"""Model fits agree with dense least squares, optimality conditions and metric laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from errorlens import presets
from errorlens.operators import regression
from errorlens.operators.regression import expand, monomial_plan
from errorlens.plans import clustering, modeling
from errorlens.plans import preparation as prep


@pytest.fixture(scope="module")
def data(spark, sf_medium):
    rows = prep.prepare_dataset(spark, sf_medium).collect()
    def pick(split):
        chosen = [r for r in rows if r.split == split]
        x = np.array([[r[c] for c in presets.SCALED_FEATURES] for r in chosen])
        y = np.array([r.prediction_error for r in chosen])
        return x, y
    return pick("train"), pick("validate")


def test_baselines_match_sql(spark, sf_medium):
    from oracle import assert_same_rows
    assert_same_rows(modeling.baseline_predictions(spark, sf_medium), sf_medium,
                     modeling.BASELINE_PREDICTIONS_SQL)


def test_ols_and_polynomials_match_lstsq(spark, sf_medium, data):
    (x, y), (xv, yv) = data
    board = {r.model: r for r in modeling.model_suite_scoreboard(spark, sf_medium).collect()}
    plan = monomial_plan(6, 6)
    for degree in (1, 2, 3, 4):
        k = sum(1 for _, _, c in plan if len(c) <= degree)
        a = np.hstack([np.ones((len(x), 1)), expand(x, plan)[:, :k]])
        w, *_ = np.linalg.lstsq(a, y, rcond=None)
        name = "ols_preds" if degree == 1 else modeling.poly_name(degree)
        assert board[name].train_rmse == pytest.approx(np.sqrt(np.mean((a @ w - y) ** 2)), rel=1e-9)
    terms = {r.term: r.coefficient for r in modeling.ols_fit(spark, sf_medium).collect()}
    a = np.hstack([np.ones((len(x), 1)), x])
    w, *_ = np.linalg.lstsq(a, y, rcond=None)
    assert terms["intercept"] == pytest.approx(w[0], abs=1e-12)
    for j, c in enumerate(presets.SCALED_FEATURES):
        assert terms[c] == pytest.approx(w[j + 1], abs=1e-10)


def test_lasso_optimality(spark, sf_medium, data):
    (x, y), _ = data
    n = len(y)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    norms = np.sqrt((xc ** 2).sum(axis=0))
    rows = modeling.lasso_sweep(spark, sf_medium).collect()
    for alpha in presets.ALPHAS:
        coef = {r.term: r.coefficient for r in rows if r.alpha == alpha}
        w = np.array([coef[c] for c in presets.SCALED_FEATURES])
        grad = xc.T @ (yc - xc @ w) / n
        for j in range(6):
            if norms[j] == 0:
                continue
            if w[j] == 0:
                assert abs(grad[j]) <= alpha * norms[j] + 1e-9
            else:
                assert grad[j] == pytest.approx(alpha * norms[j] * np.sign(w[j]), abs=1e-9)
        assert coef["intercept"] == pytest.approx(y.mean() - x.mean(axis=0) @ w, abs=1e-12)


def test_scoreboard_laws(spark, sf_medium):
    board = {r.model: r for r in modeling.model_suite_scoreboard(spark, sf_medium).collect()}
    assert set(board) == set(modeling.MODELS)
    assert board["mean_bl"].train_r2 == 0.0 and board["mean_bl"].validate_r2 == 0.0
    assert board["ols_preds"].train_rmse <= board["mean_bl"].train_rmse
    for d in presets.POLY_DEGREES:
        assert board[modeling.poly_name(d)].train_rmse <= board["ols_preds"].train_rmse + 1e-12
    decomposition = modeling.model_error_decomposition(spark, sf_medium).collect()
    for r in decomposition:
        assert r.rmse ** 2 == pytest.approx(r.mse)
        assert r.tss == pytest.approx(r.ess + r.sse)
        if r.model == "mean_bl":
            assert not r.beats_baseline


def test_residuals(spark, sf_medium):
    rows = modeling.residual_table(spark, sf_medium)
    assert rows.select("model").distinct().count() == 16
    total = rows.where("model = 'mean_bl'").agg({"residual": "sum"}).collect()[0][0]
    assert abs(total) < 1e-9
    bad = rows.where("residual != actual - prediction").count()
    assert bad == 0


def test_kmeans_laws(spark, sf_medium):
    rows = clustering.kmeans_clusters(spark, sf_medium).collect()
    x = np.array([[r[c] for c in clustering.CLUSTER_FEATURES] for r in rows])
    lab = np.array([r.cluster for r in rows])
    train = np.array([r.split == "train" for r in rows])
    centres = np.array([x[train & (lab == c)].mean(axis=0) for c in range(5)])
    dist = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert np.array_equal(dist.argmin(axis=1), lab)
    profile = clustering.cluster_profile(spark, sf_medium).collect()
    assert sum(r.chosen for r in profile) == 1
    for r in profile:
        assert [r[c] for c in clustering.CLUSTER_FEATURES] == pytest.approx(centres[r.cluster], abs=1e-9)


def test_compare_feature_sets(spark, sf_medium):
    rows = clustering.compare_feature_sets(spark, sf_medium).collect()
    assert len(rows) == 48
    for name in ("coastal_cluster", "coastal_zone", "coastal_only"):
        assert sum(r.best for r in rows if r.feature_set == name) == 1


def test_tweedie_sweep_ridge_and_skips(spark, sf_medium, data):
    (x, y), (xv, yv) = data
    rows = {r.model: r for r in modeling.tweedie_sweep(spark, sf_medium).collect()}
    assert len(rows) == 32
    n = len(y)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    for alpha in presets.ALPHAS:
        r = rows[modeling.tweedie_name(0, alpha)]
        w = np.linalg.solve(xc.T @ xc / n + alpha * np.eye(6), xc.T @ yc / n)
        b = y.mean() - x.mean(axis=0) @ w
        assert r.status == "fitted"
        assert r.train_rmse == pytest.approx(np.sqrt(np.mean((b + x @ w - y) ** 2)), rel=1e-9)
        assert r.validate_rmse == pytest.approx(np.sqrt(np.mean((b + xv @ w - yv) ** 2)), rel=1e-9)
    negative = y.min() < 0
    for power in (1, 2, 3):
        for alpha in presets.ALPHAS:
            r = rows[modeling.tweedie_name(power, alpha)]
            if negative:
                assert r.status == "skipped" and r.train_rmse is None


def test_cluster_then_regress_ols_matches_lstsq(spark, sf_medium):
    board = {r.model: r for r in clustering.cluster_then_regress(spark, sf_medium).collect()}
    rows = clustering.kmeans_clusters(spark, sf_medium).collect()
    chosen = [r.cluster for r in clustering.cluster_profile(spark, sf_medium).collect() if r.chosen][0]
    errors = {r.transaction_id: r.prediction_error
              for r in prep.prepare_dataset(spark, sf_medium).collect()}
    train = [r for r in rows if r.split == "train"]
    x = np.array([[r[c] for c in clustering.CLUSTER_FEATURES] + [float(r.cluster == chosen)]
                  for r in train])
    y = np.array([errors[r.transaction_id] for r in train])
    a = np.hstack([np.ones((len(x), 1)), x])
    w, *_ = np.linalg.lstsq(a, y, rcond=None)
    assert board["ols_preds"].train_rmse == pytest.approx(np.sqrt(np.mean((a @ w - y) ** 2)), rel=1e-9)
    assert board["mean_bl"].train_r2 == 0.0


def test_train_fitted_baselines(spark, sf_medium, data):
    (x, y), _ = data
    rows = prep.prepare_dataset(spark, sf_medium)
    got = {r.split: r for r in modeling.baselines(rows, own_split=False).collect()}
    for split in ("train", "validate"):
        assert got[split].mean_bl == pytest.approx(y.mean(), abs=1e-12)
        assert got[split].median_bl == pytest.approx(float(np.median(y)), abs=1e-12)
    assert got["validate"].n == rows.where("split = 'validate'").count()


def test_membership_flag_for_any_cluster(spark, sf_medium):
    from errorlens.plans.workspace import workspace
    ws = workspace(spark, sf_medium)
    for cluster_id in (0, 3):
        rows = clustering.regression_rows(ws, cluster_id).collect()
        assert all(r.in_chosen == float(r.cluster == cluster_id) for r in rows)


def test_validation_rows_do_not_change_fits(spark, sf_medium):
    rows = prep.prepare_dataset(spark, sf_medium)
    shifted = rows.withColumn(
        presets.TARGET,
        F.when(F.col("split") == "validate", F.col(presets.TARGET) * 3 + 1)
         .otherwise(F.col(presets.TARGET)))
    a = modeling.fit_suite(rows, presets.SCALED_FEATURES)
    b = modeling.fit_suite(shifted, presets.SCALED_FEATURES)
    assert a.ols.coef == pytest.approx(b.ols.coef, abs=1e-15)
    for alpha in presets.ALPHAS:
        assert a.lasso[alpha].coef == pytest.approx(b.lasso[alpha].coef, abs=1e-15)
    for degree in presets.POLY_DEGREES:
        assert a.poly[degree].train_sse == pytest.approx(b.poly[degree].train_sse, rel=1e-12)


def test_assign_new_sales_with_stored_model(spark, sf_medium):
    labelled = {(r.transaction_id, r.cluster) for r in
                clustering.kmeans_clusters(spark, sf_medium).collect()}
    sales = prep.prepared_table(spark, sf_medium)
    again = clustering.assign_clusters(spark, sf_medium, sales)
    assert {(r.transaction_id, r.cluster) for r in again.collect()} == labelled


def test_model_predictions_table(spark, sf_medium):
    pred = modeling.model_predictions(spark, sf_medium)
    assert pred.columns[:4] == ["transaction_id", "home_value_scaled", "split", "actuals"]
    assert pred.columns[4:] == list(modeling.MODELS)
    scored = prep.prepare_dataset(spark, sf_medium).where("split != 'test'").count()
    assert pred.count() == scored


def test_fewer_features_need_no_second_pass(spark, sf_small):
    rows = modeling.prep.dataset(modeling.workspace(spark, sf_small))
    full = modeling.fit_suite(rows, presets.SCALED_FEATURES)
    reused = modeling.fit_suite(rows, presets.SCALED_FEATURES[:5], full.baselines, full)
    fresh = modeling.fit_suite(rows, presets.SCALED_FEATURES[:5], full.baselines)
    assert (reused.features, reused.n_train) == (fresh.features, fresh.n_train)
    np.testing.assert_allclose(reused.ols.coef, fresh.ols.coef, rtol=1e-8, atol=1e-12)
    for degree in presets.POLY_DEGREES:
        np.testing.assert_allclose(reused.poly[degree].train_sse, fresh.poly[degree].train_sse, rtol=1e-7)


def made_sales(spark):
    """Made-up train sales with more rows in each partition than a task expands at once."""
    parts = spark.sparkContext.defaultParallelism
    return spark.range(0, 5000 * parts, 1, parts).select(
        F.col("id").alias("transaction_id"), F.lit("train").alias("split"), F.rand(1).alias("a"), F.rand(2).alias("b"),
        F.rand(3).alias(presets.TARGET))


def test_factor_expands_few_rows_at_once(spark, monkeypatch):
    rows = made_sales(spark).persist()
    monkeypatch.setattr(regression, "expand", lambda x, plan: expand(x, plan) if len(x) <= 2048 else None)
    factor, n = regression.design_factor(rows, ["a", "b"], presets.TARGET, 2)
    values = rows.select("a", "b", presets.TARGET).toPandas().to_numpy()
    design = np.hstack([np.ones((len(values), 1)), expand(values[:, :2], monomial_plan(2, 2)), values[:, 2:]])
    assert n == len(values)
    np.testing.assert_allclose(factor.T @ factor, design.T @ design, rtol=1e-9)
    rows.unpersist()


def test_predictions_expand_few_rows_at_once(spark, monkeypatch):
    rows = made_sales(spark).persist()
    suite = modeling.fit_suite(rows, ["a", "b"])
    monkeypatch.setattr(modeling, "expand", lambda x, plan: expand(x, plan) if len(x) <= 2048 else None)
    name = modeling.poly_name(3)
    got = modeling.predictions(rows, suite).select("transaction_id", name).toPandas().sort_values("transaction_id")[name]
    x = rows.orderBy("transaction_id").select("a", "b").toPandas().to_numpy()
    fit = suite.poly[3]
    np.testing.assert_allclose(got, fit.intercept + expand(x, monomial_plan(2, 3)) @ fit.coef)
    rows.unpersist()
