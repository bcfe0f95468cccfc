"""Operators on small hand-built tables, including nulls, ties and edge values."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from errorlens import presets
from errorlens.functions.columns import decode_codes, inverted_flag, snap_to_grid, truncate_to_long
from errorlens.operators.cluster import fit_kmeans
from errorlens.operators.geo import edge_flags, zone_flag
from errorlens.operators.metrics import decomposition, scoreboard
from errorlens.operators.outliers import iqr_filter
from errorlens.operators.quantiles import collect_quantiles, exact_quantiles
from errorlens.operators.ranking import exclusive_prefix_sums
from errorlens.operators.regression import (
    design_factor,
    lasso,
    least_squares,
    ridge,
    summarize,
    tweedie_fits,
    tweedie_irls,
)
from errorlens.operators.scaling import fit_standardizer
from errorlens.operators.split import hash_split
from errorlens.operators.stats import correlation_matrix, histogram, rank_sum_test
from errorlens.sources.extract import latest_per_key, sales_in_window


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_date_window_is_inclusive(spark):
    days = [dt.date(2016, 12, 31), dt.date(2017, 1, 1), dt.date(2017, 12, 31), dt.date(2018, 1, 1)]
    df = frame(spark, [(d,) for d in days], "transactiondate date")
    got = sorted(r[0] for r in sales_in_window(df).collect())
    assert got == days[1:3]


def test_latest_keeps_ties(spark):
    df = frame(spark, [(1, dt.date(2017, 1, 5), 10), (1, dt.date(2017, 6, 1), 11),
                       (1, dt.date(2017, 6, 1), 12), (2, dt.date(2017, 2, 1), 13)],
               "parcelid long, transactiondate date, id long")
    got = sorted(r.id for r in latest_per_key(df, "parcelid", "transactiondate").collect())
    assert got == [11, 12, 13]


def test_casts_and_decoding(spark):
    df = frame(spark, [(6037.0, 2.7), (9999.0, -2.7), (None, None)], "fips double, v double")
    got = df.select(decode_codes("fips", presets.COUNTY_NAMES).alias("c"),
                    truncate_to_long("v").alias("t")).collect()
    assert [(r.c, r.t) for r in got] == [("LA", 2), (None, -2), (None, None)]
    flags = frame(spark, [(True,), (False,), (None,)], "f boolean")
    assert [r[0] for r in flags.select(inverted_flag("f")).collect()] == [0.0, 1.0, None]


def test_quartiles_interpolate(spark):
    df = frame(spark, [(1.0,), (2.0,), (4.0,), (8.0,), (None,)], "x double")
    for limit in (0, 10**6):  # bucketed path and direct path
        got = collect_quantiles(exact_quantiles(df, ["x"], [0.25, 0.5, 0.75], direct_limit=limit))
        assert [got[("x", p)][1] for p in (0.25, 0.5, 0.75)] == [1.75, 3.0, 5.0]


def test_bucketed_quantiles_match_numpy_with_groups_and_ties(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.normal(size=3000), 2)
    groups = rng.choice(["a", "b", None], size=3000)
    df = frame(spark, [(g, float(v)) for g, v in zip(groups, values)], "g string, x double")
    got = exact_quantiles(df, ["x"], [0.0, 0.1, 0.5, 0.9, 1.0], ["g"], buckets=8,
                          direct_limit=0).collect()
    for r in got:
        chosen = values[np.array([g == r.g for g in groups])]
        assert r.quantile == pytest.approx(np.quantile(chosen, r.p), abs=1e-12)


def test_prefix_sums_bucketed_equals_direct(spark):
    rows = [(k, float(v), v % 3) for k in ("a", "b") for v in range(500)]
    df = frame(spark, rows, "k string, v double, w long")
    a = exclusive_prefix_sums(df, ["k"], "v", ["w"], buckets=7, direct_limit=0)
    b = exclusive_prefix_sums(df, ["k"], "v", ["w"], direct_limit=10**6)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_iqr_strict_bounds_zero_iqr_and_order(spark):
    df = frame(spark, [(float(v),) for v in (1, 2, 3, 4, 7)], "x double")
    kept, passes = iqr_filter(df, ["x"])
    assert passes[0].upper == 7.0 and sorted(r.x for r in kept.collect()) == [1, 2, 3, 4]
    flat = frame(spark, [(float(v),) for v in (3, 3, 3, 3, 9)], "x double")
    assert iqr_filter(flat, ["x"])[0].count() == 0
    pairs = frame(spark, [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 4.0), (5.0, 8.0), (100.0, 9.0)],
                  "a double, b double")
    assert iqr_filter(pairs, ["a", "b"])[0].count() == 4
    assert iqr_filter(pairs, ["b", "a"])[0].count() == 5
    empty = frame(spark, [], "x double")
    kept, passes = iqr_filter(empty, ["x"])
    assert kept.count() == 0 and passes[0].q1 is None


def test_grid_cells_round_half_even(spark):
    df = frame(spark, [(33000100,), (33003300,)], "lat long")
    got = [r[0] for r in df.select(snap_to_grid("lat", presets.COAST_GRID)).collect()]
    assert got == [165001, 165017]


def test_coastal_edge_and_zones(spark):
    pts = [(33600000, -117900000), (33600020, -117800000), (33700000, -117900020),
           (34000000, -118300000)]
    df = frame(spark, pts, "latitude long, longitude long")
    got = edge_flags(df, presets.COAST_GRID, presets.COAST_LAT_CELL_MAX,
                     presets.COAST_LON_CELL_MIN).orderBy("latitude").collect()
    assert [r.is_coastal for r in got] == [True, False, False, False]
    inland = frame(spark, [(33850000, -118100000, False), (33960000, -118100000, False)],
                   "latitude long, longitude long, is_coastal boolean")
    zoned = zone_flag(inland, presets.ZONES).orderBy("latitude").collect()
    assert [r.in_zone for r in zoned] == [False, True]


def test_standardizer(spark):
    df = frame(spark, [("train", 1.0), ("train", 2.0), ("train", 3.0), ("validate", 4.0)],
               "split string, x double")
    fit = fit_standardizer(df.where("split = 'train'"), ["x"])
    got = [r.x_scaled for r in fit.apply(df).orderBy("x").collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745, 2.449490], abs=1e-6)
    const = fit_standardizer(frame(spark, [(5.0,), (5.0,)], "x double"), ["x"])
    assert const.divisor("x") == 1.0


def test_split_shares_and_stability(spark):
    df = spark.range(20000).withColumnRenamed("id", "key")
    labelled = hash_split(df, ["key"])
    shares = {r.split: r["count"] / 20000 for r in labelled.groupBy("split").count().collect()}
    assert shares["test"] == pytest.approx(0.2, abs=0.02)
    assert shares["validate"] == pytest.approx(0.2, abs=0.02)
    again = hash_split(df.repartition(7), ["key"])
    assert labelled.exceptAll(again).count() == 0


def test_rank_sum_small_case(spark):
    rows = [(True, v) for v in (2.0, 3.0, 3.0, 5.0)] + [(False, v) for v in (1.0, 2.0, 3.0, 4.0)]
    got = rank_sum_test(frame(spark, rows, "f boolean, e double"), "f", "e").collect()[0]
    assert got.u == 10.5
    assert got.z == pytest.approx(0.595341, abs=1e-6)
    assert got.p == pytest.approx(0.275808, abs=1e-6)
    assert got.reject is False
    one_sided = rank_sum_test(frame(spark, [(True, 1.0)], "f boolean, e double"), "f", "e")
    r = one_sided.collect()[0]
    assert (r.n1, r.n2, r.z, r.p, r.reject) == (1, 0, None, None, None)


def test_correlation_constant_and_nulls(spark):
    rows = [(1.0, 5.0, 1.0), (2.0, 5.0, None), (3.0, 5.0, 2.0), (4.0, 5.0, 4.0)]
    got = {(r.col_a, r.col_b): r.r for r in
           correlation_matrix(frame(spark, rows, "a double, c double, b double"), ["a", "c", "b"]).collect()}
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "a")] == 1.0
    expected = np.corrcoef([1.0, 3.0, 4.0], [1.0, 2.0, 4.0])[0, 1]
    assert got[("a", "b")] == pytest.approx(expected) and got[("b", "a")] == pytest.approx(expected)


def test_histogram_edges(spark):
    df = frame(spark, [(float(v),) for v in (0, 1, 2, 3, 4, 10)] + [(None,)], "x double")
    got = histogram(df, ["x"], 5).orderBy("bin").collect()
    assert [r.rows for r in got] == [2, 2, 1, 0, 1]
    flat = histogram(frame(spark, [(2.0,), (2.0,)], "x double"), ["x"], 3).orderBy("bin").collect()
    assert [r.rows for r in flat] == [2, 0, 0]


def _linear_frame(spark):
    rows = [("train", float(x), float(y)) for x, y in ((1, 1), (2, 3), (3, 2), (4, 4))]
    return frame(spark, rows, "split string, x double, y double")


def test_ols_metrics_and_lasso_small_case(spark):
    df = _linear_frame(spark)
    factor, n = design_factor(df, ["x"], "y", 1)
    s = summarize(factor, n, 1)
    ols = least_squares(s)
    assert (ols.intercept, ols.coef[0]) == pytest.approx((0.5, 0.8))
    pred = df.select("split", F.col("y").alias("actuals"),
                     (F.lit(0.5) + F.lit(0.8) * F.col("x")).alias("m"))
    board = scoreboard(pred, ["m"], splits=("train",)).collect()[0]
    assert board.train_rmse == pytest.approx(0.670820, abs=1e-6)
    assert board.train_r2 == pytest.approx(0.64)
    dec = decomposition(pred, ["m"]).collect()[0]
    assert (dec.sse, dec.ess, dec.tss, dec.mse) == pytest.approx((1.8, 3.2, 5.0, 0.45))
    assert dec.baseline_rmse == pytest.approx(1.118034, abs=1e-6) and dec.beats_baseline
    assert lasso(s, 0.1).coef[0] == pytest.approx(0.621115, abs=1e-6)
    assert lasso(s, 1.0).coef[0] == 0.0
    r = ridge(s, 0.5)
    assert r.coef[0] == pytest.approx((4 / 4) / (5 / 4 + 0.5))


def test_tweedie_log_link_matches_numpy(spark):
    # Made-up positive targets, so that the log-link fits are defined.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 2))
    y = np.exp(0.3 + 0.5 * x[:, 0] - 0.2 * x[:, 1]) * rng.gamma(4.0, 0.25, size=400)
    df = frame(spark, [(float(a), float(b), float(c)) for (a, b), c in zip(x, y)],
               "a double, b double, y double")
    for power in (1, 2, 3):
        alpha = 0.01
        fit = tweedie_irls(df, ["a", "b"], "y", power, alpha)
        beta = np.concatenate([[fit.intercept], fit.coef])
        design = np.hstack([np.ones((400, 1)), x])
        mu = np.exp(design @ beta)
        grad = -(design.T @ ((y - mu) * mu ** (1 - power))) / 400 + alpha * np.r_[0.0, beta[1:]]
        assert np.max(np.abs(grad)) < 1e-8


def test_tweedie_fits_together_match_a_dense_solver(spark):
    # Made-up positive targets with a long tail; far starting points need shortened steps.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 3)) * [1.0, 3.0, 0.2]
    y = np.exp(2.0 + x @ [1.5, -0.8, 0.4]) * rng.gamma(0.7, 1.5, size=600) + 1e-6
    df = frame(spark, [tuple(map(float, (*a, b))) for a, b in zip(x, y)], "a double, b double, c double, y double")
    settings = [(power, alpha) for power in (1, 2) for alpha in (0.0, 0.01, 10.0)]
    design = np.hstack([np.ones((600, 1)), x])
    for (power, alpha), fit in zip(settings, tweedie_fits(df, ["a", "b", "c"], "y", settings)):
        beta, penalty = np.array([np.log(y.mean()), 0, 0, 0]), np.array([0, alpha, alpha, alpha])

        def loss(b):
            eta = design @ b
            part = np.exp(eta) - y * eta if power == 1 else y * np.exp(-eta) + eta
            return part.mean() + penalty @ b**2 / 2

        for _ in range(300):  # Newton with the exact curvature, which is convex for these powers
            mu = np.exp(design @ beta)
            slope = design.T @ ((mu - y) * mu ** (1 - power)) / 600 + penalty * beta
            exact = mu if power == 1 else y / mu
            step = np.linalg.solve((design * exact[:, None]).T @ design / 600 + np.diag(penalty), slope)
            while loss(beta - step) > loss(beta) + 1e-12 * abs(loss(beta)):
                step = step / 2
            beta = beta - step
        assert fit.converged
        np.testing.assert_allclose([fit.intercept, *fit.coef], beta, rtol=1e-6, atol=1e-7)


def test_tweedie_fits_report_what_is_still_open(spark):
    df = frame(spark, [(0.0, 1.0), (1.0, 5.0), (2.0, 9.0), (None, 3.0)], "a double, y double")
    fits = tweedie_fits(df, ["a"], "y", [(1, 0.0), (2, 1e9)], max_iter=3)
    assert [f.converged for f in fits] == [False, True]
    assert not tweedie_fits(df.limit(0), ["a"], "y", [(1, 0.0)])[0].converged


def test_kmeans_separated_groups(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    pts = np.vstack([c + rng.normal(scale=0.3, size=(100, 2)) for c in centres])
    df = frame(spark, [tuple(map(float, p)) for p in pts], "a double, b double")
    fit = fit_kmeans(df, ["a", "b"], 3, seed=5, starts=3)
    assert np.allclose(np.sort(fit.centres, axis=0), np.sort(centres, axis=0), atol=0.2)
    labels = np.array([r.cluster for r in fit.assign(df).collect()])
    assert len(set(labels[:100])) == len(set(labels[100:200])) == len(set(labels[200:])) == 1
    assert math.isfinite(fit.cost)


def test_factor_tree_merge_matches_lstsq(spark, monkeypatch):
    from errorlens.operators import regression
    monkeypatch.setattr(regression, "_DRIVER_MERGE_BYTES", 0)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 3))
    y = 1.0 + x @ np.array([0.5, -2.0, 0.25]) + rng.normal(scale=0.1, size=3000)
    df = frame(spark, [tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)],
               "a double, b double, c double, y double").repartition(20)
    factor, n = design_factor(df, ["a", "b", "c"], "y", 2)
    assert n == 3000
    plan = regression.monomial_plan(3, 2)
    fit = least_squares(summarize(factor, n, len(plan)))
    design = np.hstack([np.ones((3000, 1)), regression.expand(x, plan)])
    w, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert fit.intercept == pytest.approx(w[0], abs=1e-10)
    assert fit.coef == pytest.approx(w[1:], abs=1e-10)
    assert fit.train_sse == pytest.approx(float(np.sum((design @ w - y) ** 2)), rel=1e-9)


def test_session_settings():
    from pyspark.sql import SparkSession

    from errorlens.session import RECOMMENDED, configure

    builder = configure(SparkSession.Builder(), checkpoint_dir="/shared/ckpt", shuffle_partitions=64)
    options = builder._options
    for key, value in RECOMMENDED.items():
        assert options[key] == value
    assert options["spark.checkpoint.dir"] == "/shared/ckpt"
    assert options["spark.sql.shuffle.partitions"] == "64"


def test_rank_does_not_depend_on_the_row_count():
    import numpy as np

    from errorlens.operators.regression import FactorSummary, least_squares

    # The last direction is weak but real.
    rc = np.diag([1.0, 1e-3, 1e-9])
    few, many = (least_squares(FactorSummary(n, np.zeros(3), 0.0, rc, np.ones(3), 0.0)) for n in (10**4, 10**11))
    assert few.rank == many.rank == 3 and few.train_sse == many.train_sse


def test_general_filters_and_counts(spark):
    from errorlens.functions.columns import any_of
    from errorlens.operators.geo import grid_counts
    from errorlens.operators.ordering import extreme_row, first_rows
    from errorlens.operators.stats import coverage

    rows = [("Ranch", None, 33_999_999, -118_000_001, 0.5), (None, "Mobile Home", 34_000_000, -118_000_000, -0.5),
            (None, None, 34_000_001, -117_999_999, 0.1), ("ranch", "Other", -1, -1, 0.0)]
    df = frame(spark, rows, "style string, use string, latitude long, longitude long, e double")
    pick = any_of({"style": ["Ranch"], "use": ["Mobile Home"]})
    assert [r[0] for r in df.select(pick).collect()] == [True, True, False, False]
    got = {r.predicate: r.rows for r in coverage(df, {"all": F.lit(True), "pick": pick}).collect()}
    assert got == {"all": 4, "pick": 2}
    cells = {(r.lat_cell, r.lon_cell): (r.rows, r.flagged) for r in
             grid_counts(df, 10000, {"flagged": pick}, target="e").collect()}
    assert cells[(3399, -11801)] == (1, 1) and cells[(3400, -11800)] == (2, 1)
    assert cells[(-1, -1)] == (1, 0)
    by = grid_counts(df, 10000, by=["style"]).count()
    assert by == 3  # the two rows without a style share a cell
    top = first_rows(df, [F.col("latitude").desc()], 2).collect()
    assert [r.position for r in top] == [1, 2] and top[0].latitude == 34_000_001
    assert extreme_row(df, [F.col("longitude").asc()]).collect()[0].longitude == -118_000_001


def test_exact_split_sizes_and_copies(spark):
    from errorlens.operators.split import exact_hash_split

    for n, expected in ((10, {"train": 6, "validate": 2, "test": 2}),
                        (11, {"train": 6, "validate": 2, "test": 3})):
        df = spark.range(n).withColumnRenamed("id", "key")
        got = {r.split: r["count"] for r in exact_hash_split(df, ["key"]).groupBy("split").count().collect()}
        assert got == expected
    # Repeated rows stay in the output as often as in the input.
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, "b"), (3, None), (3, None)] + [(k, "x") for k in range(4, 24)]
    df = frame(spark, rows, "key long, v string")
    out = exact_hash_split(df, ["key"])
    assert out.drop("split").exceptAll(df).count() == 0 and df.exceptAll(out.drop("split")).count() == 0
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert sizes == {"test": 6, "validate": 5, "train": 15}
    again = exact_hash_split(df.repartition(5), ["key"])
    assert out.exceptAll(again).count() == 0
    bucketed = exact_hash_split(df, ["key"], direct_limit=0)
    assert out.exceptAll(bucketed).count() == 0 and bucketed.exceptAll(out).count() == 0


def test_kmeans_gives_up_hopeless_starts_without_a_worse_result(spark, monkeypatch):
    from errorlens.operators import cluster

    rows = spark.range(3000).selectExpr("randn(3) * (1 + id % 4) AS a", "id % 3 + rand(4) AS b").persist()
    passes = []
    step = cluster._lloyd_step
    monkeypatch.setattr(cluster, "_lloyd_step", lambda *args: passes.append(len(args[-1])) or step(*args))
    found = {}
    for patience in (float("inf"), 20):
        monkeypatch.setattr(cluster, "PATIENCE", patience)
        passes.clear()
        found[patience] = cluster.fit_kmeans(rows, ["a", "b"], 5, seed=1, starts=6, sample_rows=50).cost, sum(passes)
    assert found[20][0] <= found[float("inf")][0] * (1 + 1e-9)
    assert found[20][1] < found[float("inf")][1]
