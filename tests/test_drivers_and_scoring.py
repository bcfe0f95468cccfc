"""Attributes behind the error, city tiers, later sales, final scores and cluster variants."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from errorlens.operators.cluster import fit_kmeans
from errorlens.operators.geo import edge_flags
from errorlens.plans import audit, clustering, exploration, modeling, scoring
from errorlens.plans import preparation as prep
from errorlens.plans.drivers import cost_tiers, error_drivers, explained_share
from errorlens.presets import Grid


def test_explained_share_by_hand(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1.0), ("a", 1.0, 3.0), ("b", 2.0, 5.0), (None, None, 7.0), ("b", 9.0, None)],
        "kind string, size double, y double")
    rows = {r.column_name: r for r in explained_share(df, ["kind", "size"], "y").collect()}
    for name in ("kind", "size"):  # groups {1, 3}, {5}, {7} around a mean of 4
        assert rows[name].groups == 3
        assert rows[name].explained == pytest.approx((2 * 4 + 1 + 9) / 20)
        assert rows[name].adjusted == pytest.approx(1 - 0.1 * 3 / 1)
    constant = explained_share(df.withColumn("y", F.lit(1.0)), ["kind"], "y").first()
    assert (constant.groups, constant.explained, constant.adjusted) == (3, None, None)
    nothing = explained_share(df.limit(0), ["kind"], "y").first()
    assert (nothing.groups, nothing.explained, nothing.adjusted) == (0, None, None)


def test_error_drivers_match_pandas(spark, sf_small):
    rows = audit.wide_extract(spark, sf_small).toPandas()
    rows = rows[rows.logerror.notna()]
    y = rows.logerror.to_numpy()
    found = {r.column_name: r for r in error_drivers(spark, sf_small).collect()}
    assert len(found) == 64
    for name in ("taxamount", "yearbuilt", "regionidcity", "heatingorsystemdesc"):
        values = rows[name]
        if dict(audit.wide_extract(spark, sf_small).dtypes)[name] == "double":
            m = values.notna().sum()
            values = np.floor(10 * (values.rank(method="min") - 1) / m)
        groups = [y[i] for i in rows.reset_index(drop=True).groupby(values.to_numpy(), dropna=False).indices.values()]
        missing = y[values.isna().to_numpy()]
        if len(missing) and sum(map(len, groups)) < len(y):
            groups.append(missing)
        between = sum(len(g) * (g.mean() - y.mean()) ** 2 for g in groups)
        assert found[name].groups == len(groups)
        assert found[name].explained == pytest.approx(between / ((y - y.mean()) ** 2).sum(), abs=1e-9)


def test_cost_tiers_share_equal_means(spark):
    values = [(1, 10.0, 0.5), (1, 30.0, None), (2, 20.0, None), (3, 40.0, 1.0), (4, 50.0, 2.0),
              (None, 5.0, 1.0), (5, None, 1.0)]
    df = spark.createDataFrame(values, "regionidcity long, taxvaluedollarcnt double, logerror double")
    rows = {r.regionidcity: tuple(r)[1:] for r in cost_tiers(df).collect()}
    assert rows == {1: (2, 20.0, "low", 0.5), 2: (1, 20.0, "low", None),
                    3: (1, 40.0, "medium", 1.0), 4: (1, 50.0, "high", 2.0)}
    assert cost_tiers(df.limit(0)).count() == 0


def test_edges_against_known_rows(spark):
    grid = Grid(1.0, 0)  # bands of one degree
    known = spark.createDataFrame([(1_000_000, 5_000_000), (1_100_000, 5_200_000)], "latitude long, longitude long")
    new = spark.createDataFrame([(900_000, 4_900_000), (1_000_000, 5_100_000), (3_000_000, 1)],
                                "latitude long, longitude long")
    flags = {r.longitude: r.is_coastal for r in edge_flags(new, grid, reference=known).collect()}
    assert flags == {4_900_000: True, 5_100_000: False, 1: False}


def test_later_sales_are_scored_with_fitted_figures(spark, sf_medium):
    rows = scoring.score_new_sales(spark, sf_medium).collect()
    assert rows and all(r.transactiondate >= dt.date(2018, 1, 1) for r in rows)
    assert all(r.in_zone for r in rows if r.is_coastal)
    model = modeling.ols_fit(spark, sf_medium).collect()
    weights = {r.term: r.coefficient for r in model}
    scale = {r.feature: r for r in prep.scaler_statistics(spark, sf_medium).collect()}
    homes = {r.parcelid: r for r in spark.read.parquet(f"{sf_medium}/properties_2017.parquet").collect()}
    columns = {"home_value": "taxvaluedollarcnt", "baths": "bathroomcnt", "beds": "bedroomcnt",
               "finished_area": "calculatedfinishedsquarefeet"}
    records = spark.read.parquet(f"{sf_medium}/properties_2017.parquet").groupBy("parcelid").count()
    single = {r.parcelid for r in records.where("count = 1").collect()}
    for r in [r for r in rows if int(r.parcel_id) in single][:50]:
        values = {k: homes[int(r.parcel_id)][c] for k, c in columns.items()}
        values |= {"is_coastal": 1 - r.is_coastal, "in_zone": 1 - r.in_zone}
        expected = weights["intercept"] + sum(
            weights[f"{k}_scaled"] * (int(v) if k in ("home_value", "finished_area") else v)
            / scale[k].divisor - weights[f"{k}_scaled"] * scale[k].mean / scale[k].divisor for k, v in values.items())
        assert r.predicted_error == pytest.approx(expected, abs=1e-9)


def test_a_new_session_scores_without_the_old_sales(spark, sf_medium, monkeypatch):
    before = sorted(map(tuple, scoring.score_new_sales(spark, sf_medium).collect()))
    monkeypatch.setattr("errorlens.plans.workspace._WORKSPACES", {})  # as a new session begins

    def no_fit(*args):
        raise AssertionError("fitted again")

    for name in ("clean", "outlier_passes", "prepared", "scaler"):
        monkeypatch.setattr(prep, name, no_fit)
    assert sorted(map(tuple, scoring.score_new_sales(spark, sf_medium).collect())) == before


def test_final_score(spark, sf_medium):
    boards = [("b", "x", 1.0), ("a", "z", 1.0 + 1e-12), ("a", "y", 1.1), ("a", "w", None)]
    assert clustering.best_fitted(boards) == ("a", "z", 1.0 + 1e-12)
    row = clustering.final_test_score(spark, sf_medium).first()
    y = [r[0] for r in prep.prepare_dataset(spark, sf_medium).where("split = 'test'").select("prediction_error").collect()]
    assert row.test_rows == len(y)
    assert row.baseline_rmse == pytest.approx(np.std(y))
    assert row.test_r2 == pytest.approx(1 - (row.test_rmse / row.baseline_rmse) ** 2)
    assert row.beats_baseline == (row.test_r2 > 0)


def test_outliers_kept(spark, sf_medium):
    rows = prep.prepare_with_outliers(spark, sf_medium)
    assert rows.count() == prep.clean_extract(spark, sf_medium).count()
    train = rows.where("split = 'train'").toPandas()
    for c in ("home_value_scaled", "in_zone_scaled"):
        assert train[c].mean() == pytest.approx(0, abs=1e-9) and train[c].std(ddof=0) == pytest.approx(1)
    assert rows.where("is_coastal and not in_zone").count() == 0


def test_cluster_variants(spark, sf_medium):
    rows = clustering.value_area_coast_clusters(spark, sf_medium).collect()
    train = prep.prepare_dataset(spark, sf_medium).where("split = 'train'").toPandas()
    centres = np.array([tuple(r)[2:5] for r in sorted(rows)])
    x = train[list(clustering.VALUE_AREA_COAST)].to_numpy()
    label = ((x[:, None] - centres[None]) ** 2).sum(2).argmin(1)
    assert [r.train_rows for r in sorted(rows)] == np.bincount(label).tolist()
    assert centres.tolist() == sorted(centres.tolist())
    cells = clustering.cluster_map(spark, sf_medium).groupBy("cluster").agg(F.sum("rows")).collect()
    assert dict(map(tuple, cells)) == {
        r.cluster: r.train_rows for r in clustering.cluster_profile(spark, sf_medium).collect()}


def test_kmeans_finds_a_tiny_distant_group_and_few_points(spark):
    near = spark.range(60_000).selectExpr("rand(1) AS a", "rand(2) AS b")
    far = spark.range(2).selectExpr("1000D AS a", "1000D + id AS b")
    centres = fit_kmeans(near.unionByName(far), ["a", "b"], 3, seed=1, starts=2).centres
    assert centres[-1].tolist() == [1000.0, 1000.5]
    few = fit_kmeans(far.unionByName(far), ["a", "b"], 5, seed=1, starts=2)
    assert few.centres.tolist() == [[1000, 1000], [1000, 1001]]
    none = fit_kmeans(far.limit(0), ["a", "b"], 5, seed=1)
    assert none.centres.shape == (0, 2) and none.assign(far.limit(0)).count() == 0


def test_jobs_when_the_outlier_filter_removes_all_rows(spark, sf_small, tmp_path):
    """Equal bath counts leave no value strictly between the bounds (altered for this test)."""
    for name in ("properties_2017", "predictions_2017"):
        rows = spark.read.parquet(f"{sf_small}/{name}.parquet")
        if "bathroomcnt" in rows.columns:
            rows = rows.withColumn("bathroomcnt", F.lit(2.0))
        rows.write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    base = str(tmp_path)
    counts = {job.__name__: job(spark, base).count() for job in (
        prep.prepare_dataset, clustering.kmeans_clusters, clustering.cluster_profile,
        clustering.value_area_coast_clusters, clustering.cluster_map, scoring.score_new_sales,
        clustering.cluster_then_regress, clustering.compare_feature_sets, clustering.final_test_score,
        modeling.model_suite_scoreboard, modeling.tweedie_sweep, exploration.grid_sweep,
        exploration.feature_quantiles, exploration.approx_feature_quantiles)}
    assert counts == {
        "prepare_dataset": 0, "kmeans_clusters": 0, "cluster_profile": 0, "value_area_coast_clusters": 0,
        "cluster_map": 0, "score_new_sales": 0, "cluster_then_regress": 16, "compare_feature_sets": 48,
        "final_test_score": 1, "model_suite_scoreboard": 16, "tweedie_sweep": 32, "grid_sweep": 27,
        "feature_quantiles": 5, "approx_feature_quantiles": 5}
