"""Hot keys: one parcel holding a third of the rows must not change results or plans."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from errorlens.operators.quantiles import exact_quantiles
from errorlens.operators.stats import rank_sum_test
from errorlens.sources.extract import latest_per_key, one_per_key


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(17)
    rows = []
    for i in range(3000):
        parcel = 1 if i % 3 == 0 else 100 + i
        day = dt.date(2017, 1, 1) + dt.timedelta(days=int(rng.integers(0, 365)))
        rows.append((parcel, i, day, float(np.round(rng.normal(), 3))))
    return spark.createDataFrame(rows, "parcelid long, id long, transactiondate date, e double")


def test_latest_and_one_per_key_on_hot_parcel(skewed):
    rows = skewed.collect()
    hot_last = max(r.transactiondate for r in rows if r.parcelid == 1)
    latest = latest_per_key(skewed, "parcelid", "transactiondate").where("parcelid = 1").collect()
    assert {r.transactiondate for r in latest} == {hot_last}
    assert len(latest) == sum(1 for r in rows if r.parcelid == 1 and r.transactiondate == hot_last)
    one = one_per_key(skewed, "parcelid", ["transactiondate", "id"])
    assert one.count() == len({r.parcelid for r in rows})
    best = max((r.transactiondate, r.id) for r in rows if r.parcelid == 1)
    got = one.where("parcelid = 1").collect()[0]
    assert (got.transactiondate, got.id) == best


def test_plans_aggregate_before_shuffling(skewed):
    plan = one_per_key(skewed, "parcelid", ["transactiondate", "id"])._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "partial_max_by" in text
    assert "Window" not in text


def test_grouped_quantiles_with_hot_group(skewed):
    grouped = skewed.withColumn("g", (F.col("parcelid") == 1).cast("string"))
    rows = grouped.collect()
    for limit in (0, 10**6):
        got = exact_quantiles(grouped, ["e"], [0.1, 0.5, 0.9], ["g"], buckets=16,
                              direct_limit=limit).collect()
        for r in got:
            values = np.array([x.e for x in rows if x.g == r.g])
            assert r.quantile == pytest.approx(np.quantile(values, r.p), abs=1e-12)


def test_rank_test_ignores_partitioning(skewed):
    flagged = skewed.withColumn("f", F.col("parcelid") == 1)
    a = rank_sum_test(flagged, "f", "e").collect()[0]
    b = rank_sum_test(flagged.repartition(17, "id"), "f", "e").collect()[0]
    assert (a.n1, a.n2, a.u) == (b.n1, b.n2, b.u)
    assert a.z == pytest.approx(b.z, rel=1e-12)


def test_many_groups(spark):
    df = spark.range(60_000).selectExpr("CAST(id % 12000 AS STRING) AS g", "CAST(id AS DOUBLE) AS x")
    for limit in (0, 500_000):
        rows = exact_quantiles(df, ["x"], [0.5], ["g"], buckets=4, direct_limit=limit).collect()
        assert len(rows) == 12_000
        assert all(r.quantile == int(r.g) + 24_000 for r in rows)


def test_both_quantile_ways_give_the_same_doubles(spark):
    df = spark.range(3001).selectExpr("CAST(hash(id) AS DOUBLE) / 700 AS x")
    probs = [0.01, 0.25, 0.33, 0.5, 0.75, 0.987]
    direct, bucketed = [{r.p: r.quantile for r in exact_quantiles(df, ["x"], probs, direct_limit=n).collect()}
                        for n in (500_000, 0)]
    assert direct == bucketed and len(direct) == len(probs)
