"""The preparation stages agree with their equivalent SQL on the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from errorlens.plans import preparation as prep
from oracle import assert_same_rows

STAGES = [
    (prep.narrow_extract, prep.NARROW_EXTRACT_SQL),
    (prep.clean_extract, prep.CLEAN_EXTRACT_SQL),
    (prep.outlier_filtered_extract, prep.OUTLIER_FILTERED_EXTRACT_SQL),
    (prep.outlier_rows, prep.OUTLIER_ROWS_SQL),
    (prep.iqr_bounds, prep.IQR_BOUNDS_SQL),
    (prep.prepared_table, prep.PREPARED_TABLE_SQL),
    (prep.prepare_dataset, prep.PREPARE_DATASET_SQL),
    (prep.exploration_table, prep.EXPLORATION_TABLE_SQL),
    (prep.scaler_statistics, prep.SCALER_STATISTICS_SQL),
]


@pytest.mark.parametrize("job,sql", STAGES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_stage_matches_sql(spark, sf_medium, job, sql):
    assert assert_same_rows(job(spark, sf_medium), sf_medium, sql) > 0


@pytest.mark.parametrize("job,sql", STAGES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_stage_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_extract_is_stored_once(spark, sf_small):
    first = prep.narrow_extract(spark, sf_small)
    files = set(first.inputFiles())
    again = prep.narrow_extract(spark, sf_small)
    assert set(again.inputFiles()) == files
    assert all("/errorlens/narrow_extract/" in f for f in files)


def test_iqr_bounds_chain(spark, sf_medium):
    report = prep.iqr_bounds(spark, sf_medium).orderBy("pass").collect()
    assert [r.column_name for r in report] == ["home_value", "baths", "beds", "finished_area"]
    assert report[0].rows_in == prep.clean_extract(spark, sf_medium).count()
    for before, after in zip(report, report[1:]):
        assert after.rows_in == before.rows_out
    assert report[-1].rows_out == prep.outlier_filtered_extract(spark, sf_medium).count()
    for r in report:
        assert r.lower == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))


def test_dataset_split_and_scaling(spark, sf_medium):
    rows = prep.prepare_dataset(spark, sf_medium)
    shares = {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
    total = sum(shares.values())
    assert total == prep.prepared_table(spark, sf_medium).count()
    assert set(shares) == {"train", "validate", "test"}
    stats = rows.where(F.col("split") == "train").agg(
        *[F.avg(c).alias(f"m_{c}") for c in ("home_value_scaled", "in_zone_scaled")],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in ("home_value_scaled", "in_zone_scaled")],
    ).collect()[0]
    assert abs(stats["m_home_value_scaled"]) < 1e-9
    assert stats["s_home_value_scaled"] == pytest.approx(1.0)
    # Coastal rows encode as 0, so they scale below the others.
    pair = rows.where(F.col("split") == "train").groupBy("is_coastal").agg(
        F.max("is_coastal_scaled").alias("s")).collect()
    by_flag = {r.is_coastal: r.s for r in pair}
    if len(by_flag) == 2:
        assert by_flag[True] < by_flag[False]


def test_split_ignores_partitioning(spark, sf_medium):
    rows = prep.prepared_table(spark, sf_medium)
    a = prep.split_rows(rows).select("transaction_id", "split")
    b = prep.split_rows(rows.repartition(13)).select("transaction_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_removed_and_kept_rows_partition_the_input(spark, odd_dir):
    removed = prep.outlier_rows(spark, odd_dir)
    report = {r.pass_: r for r in prep.iqr_bounds(spark, odd_dir).withColumnRenamed(
        "pass", "pass_").collect()}
    per_pass = {r["pass"]: r["count"] for r in removed.groupBy("pass").count().collect()}
    for number, r in report.items():
        assert per_pass.get(number, 0) == r.rows_in - r.rows_out
    total = removed.count() + prep.outlier_filtered_extract(spark, odd_dir).count()
    assert total == prep.clean_extract(spark, odd_dir).count()


@pytest.mark.parametrize("where", ["sf_medium", "odd_dir"])
def test_approximate_filter_stays_close(spark, request, where):
    base = request.getfixturevalue(where)
    exact = prep.outlier_filtered_extract(spark, base)
    approx = prep.approx_outlier_filter(spark, base)
    assert approx.exceptAll(prep.clean_extract(spark, base)).count() == 0
    difference = exact.exceptAll(approx).count() + approx.exceptAll(exact).count()
    assert difference <= 0.01 * exact.count()
