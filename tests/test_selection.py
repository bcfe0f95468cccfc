"""Cross-validation, certain gains, cost tiers, home values and monthly drift against plain versions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from errorlens.operators.regression import design_factors, expand, merged_factor, monomial_plan, squared_error
from errorlens.operators.resampling import bootstrap_gains
from errorlens.plans import audit, clustering, drivers, modeling, selection
from errorlens.plans.workspace import Workspace, workspace


def test_factors_by_part_hold_all_there_is_to_know(spark):
    rng = np.random.default_rng(1)
    x, part = rng.normal(size=(500, 2)), rng.integers(0, 3, 500)
    y = x @ [1.0, -2.0] + rng.normal(size=500)
    df = spark.createDataFrame([(int(p), *map(float, r), float(v)) for p, r, v in zip(part, x, y)], "p int, a double, b double, y double")
    found = design_factors(df, ["a", "b"], "y", 2, "p", 4)
    assert [n for _, n in found] == [*np.bincount(part).tolist(), 0]
    design = np.hstack([np.ones((500, 1)), expand(x, monomial_plan(2, 2))])
    w = rng.normal(size=6)
    for i in range(3):
        own = part == i
        assert squared_error(found[i][0], w[0], w[1:]) == pytest.approx(((design[own] @ w - y[own]) ** 2).sum())
    whole = merged_factor([r for r, _ in found])
    assert squared_error(whole, 0.5) == pytest.approx(((y - 0.5) ** 2).sum())


def test_cross_validation_matches_refits(spark, sf_small):
    rows = selection.fold_rows(workspace(spark, sf_small)).toPandas()
    y, fold = rows.prediction_error.to_numpy(), rows.fold.to_numpy()
    assert rows.groupby("parcel_id").fold.nunique().max() == 1
    result = {(r.feature_set, r.model): r for r in selection.cross_validate_feature_sets(spark, sf_small).collect()}
    assert len(result) == 48 and sum(r.best for r in result.values()) == 1
    assert min(r.cv_rmse for r in result.values()) == pytest.approx(next(r.cv_rmse for r in result.values() if r.best))

    chosen = np.zeros(len(y))
    for f in range(5):
        seen = rows[fold != f]
        means = seen.groupby("cluster").prediction_error.mean()
        chosen[fold == f] = (means - seen.prediction_error.mean()).abs().idxmax()
    features = {"coastal_zone": list(modeling.FEATURES), "coastal_only": list(modeling.FEATURES[:5])}
    features["coastal_cluster"] = list(clustering.CLUSTER_FEATURES)
    for name, columns in features.items():
        for model, degree in (("mean_bl", 0), ("median_bl", 0), ("ols_preds", 1)):
            guess = np.zeros(len(y))
            for f in range(5):
                x = rows[columns].to_numpy()
                if name == "coastal_cluster":
                    x = np.hstack([x, (rows.cluster == chosen[fold == f][0]).to_numpy(float)[:, None]])
                design = np.hstack([np.ones((len(y), 1)), x])
                w = np.linalg.lstsq(design[fold != f], y[fold != f], rcond=None)[0]
                own = {"mean_bl": y[fold != f].mean(), "median_bl": np.median(y[fold != f])}.get(model)
                guess[fold == f] = design[fold == f] @ w if own is None else own
            assert result[name, model].cv_rmse == pytest.approx(math.sqrt(((y - guess) ** 2).mean()), rel=1e-9)
        assert result[name, "mean_bl"].folds_won == 0


def test_gain_intervals_match_a_plain_bootstrap(spark):
    rng = np.random.default_rng(4)
    y = rng.standard_t(4, 800)
    guesses = {"base": np.zeros(800), "good": 0.3 * y + rng.normal(size=800) * 0.1, "same": np.zeros(800), "bad": rng.normal(size=800) * 0.2}
    rows = [(i, float(y[i]), *[float(g[i]) for g in guesses.values()]) for i in range(800)]
    rows += rows[:5] * 3
    df = spark.createDataFrame(rows, "id long, actuals double, " + ", ".join(f"{g} double" for g in guesses))
    found = bootstrap_gains(df, ["good", "same", "bad"], "base")
    again = bootstrap_gains(df.repartition(7), ["good", "same", "bad"], "base")
    table = np.array([r[1:] for r in rows])
    errors = (table[:, :1] - table[:, 1:]) ** 2
    draws = np.sqrt([errors[rng.integers(0, len(rows), len(rows))].mean(0) for _ in range(4000)])
    for (model, gain, low, high), column, repeated in zip(found, (1, 2, 3), again):
        assert repeated == (model, *[pytest.approx(v, abs=1e-12) for v in (gain, low, high)])
        assert gain == pytest.approx(math.sqrt(errors[:, 0].mean()) - math.sqrt(errors[:, column].mean()), abs=1e-12)
        want = np.quantile(draws[:, 0] - draws[:, column], [0.025, 0.975])
        assert [low, high] == pytest.approx(want, abs=0.1 * (want[1] - want[0]) + 1e-15)
    assert found[0][2] > 0 and found[1][1:] == (0.0, 0.0, 0.0) and found[2][2] < 0
    assert bootstrap_gains(df.limit(0), ["good"], "base") == [("good", None, None, None)]


def test_cost_tiers_as_a_feature(spark, sf_small):
    ws = workspace(spark, sf_small)
    rows = selection.tiered_rows(ws)
    assert rows.count() == modeling.prep.dataset(ws).count()
    tiers = {r.regionidcity: r.tier for r in drivers.city_cost_tiers(spark, sf_small).collect()}
    homes = spark.read.parquet(f"{sf_small}/properties_2017.parquet").select("parcelid", "regionidcity").toPandas()
    homes = homes[~homes.parcelid.duplicated(keep=False)].set_index("parcelid").regionidcity
    code = {"low": 0.0, "medium": 1.0, "high": 2.0}
    known = [r for r in rows.collect() if int(r.parcel_id) in homes.index]
    assert known and all(r.cost_tier == code.get(tiers.get(homes[int(r.parcel_id)]), 1.0) for r in known)
    board = {r.model: r for r in selection.cost_tier_models(spark, sf_small).collect()}
    before = {r.model: r for r in clustering.coastal_only_board(ws).collect()}
    assert board["mean_bl"].validate_gain == 0
    assert board["ols_preds"].train_rmse <= before["ols_preds"].train_rmse + 1e-12


def test_home_values_keep_no_copy_of_all_attributes(spark, sf_small):
    ws = Workspace(spark, sf_small)
    sales, fit = drivers.value_model(ws)
    assert fit.converged and sales.count() > 0
    assert "wide" not in ws._stages
    ws.forget()


def test_high_value_homes(spark, sf_small):
    rows = drivers.high_value_homes(spark, sf_small).toPandas()
    assert rows.value_ratio.mean() == pytest.approx(1, abs=1e-9)
    wide = audit.wide_extract(spark, sf_small).toPandas()
    x = wide[list(drivers.VALUE_ATTRIBUTES)]
    wide = wide[(wide.taxvaluedollarcnt > 0) & (x >= 0).all(axis=1)]
    assert len(rows) == len(wide)
    weights = {r.term: r.coefficient for r in drivers.home_value_coefficients(spark, sf_small).collect()}
    design = np.log1p(wide[list(drivers.VALUE_ATTRIBUTES)].to_numpy())
    ratio = wide.taxvaluedollarcnt / np.exp(weights["intercept"] + design @ [weights[c] for c in drivers.VALUE_ATTRIBUTES])
    np.testing.assert_allclose(design.T @ (ratio - 1) / len(wide), 0, atol=1e-8)  # no weight can do better
    q1, q3 = np.quantile(np.log(ratio), [0.25, 0.75])
    assert rows.is_high_value.sum() == (np.log(ratio) > q3 + 1.5 * (q3 - q1)).sum()


def test_monthly_drift(spark):
    rng = np.random.default_rng(6)
    rows = [(dt.date(2017, m, 1 + i % 28), round(float(rng.normal() + (m == 3)), 2)) for m in (1, 2, 3) for i in range(150)]
    rows += [(dt.date(2018, 1, 9), 5.0), (dt.date(2018, 1, 10), None), (dt.date(2016, 12, 31), 0.1), (dt.date(2016, 12, 31), 0.3)]
    df = spark.createDataFrame(rows, "transactiondate date, logerror double")
    found = {r.month: r for r in drivers.month_shifts(df, 2017).collect()}
    data = [(d.replace(day=1), e) for d, e in rows if e is not None]
    assert found.keys() == {m for m, _ in data}
    for month, r in found.items():
        own = np.array([e for m, e in data if m == month])
        rest = np.array([e for m, e in data if m != month and m.year == 2017])
        shift = max(abs((own <= x).mean() - (rest <= x).mean()) for _, x in data)
        assert (r.sales, r.mean_error, r.median_error) == (len(own), pytest.approx(own.mean()), pytest.approx(np.median(own)))
        assert r["shift"] == pytest.approx(shift) and r.drifted == (shift > 1.358 * math.sqrt(1 / len(own) + 1 / len(rest)))
    assert found[dt.date(2017, 3, 1)].drifted and not found[dt.date(2016, 12, 1)].drifted
    alone = drivers.month_shifts(df.where(F.col("transactiondate") < "2017-02-01").where("year(transactiondate) = 2017"), 2017).first()
    assert (alone["shift"], alone.drifted) == (None, None)
    assert drivers.month_shifts(df.limit(0), 2017).count() == 0
