"""Source readers and the shared store: NaN handling, versions and refresh."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from errorlens.sources import store
from errorlens.sources.store import complete_versions, lease_latest, materialize_once, store_path
from errorlens.sources.tables import SCHEMAS, read_table


def test_nan_reads_as_null(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up rows: a NaN error and a NaN-free row.
    rows = spark.createDataFrame([(1, 10, float("nan"), None), (2, 11, 0.25, None)],
                                 SCHEMAS["predictions_2017"])
    rows.write.parquet(os.path.join(folder, "predictions_2017.parquet"))
    got = {r.id: r.logerror for r in read_table(spark, folder, "predictions_2017").collect()}
    assert got[1] is None and got[2] == 0.25
    raw = spark.read.parquet(os.path.join(folder, "predictions_2017.parquet"))
    assert any(r.logerror is not None and math.isnan(r.logerror) for r in raw.collect())


def test_materialize_once_and_refresh(spark):
    folder = store_path(spark, "test_store", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumn("built", F.lit(len(calls)))

    first = materialize_once(spark, folder, build)
    again = materialize_once(spark, folder, build)
    assert len(calls) == 1
    assert sorted(r.built for r in again.collect()) == [1] * 5
    fresh = materialize_once(spark, folder, build, refresh=True)
    assert len(calls) == 2 and {r.built for r in fresh.collect()} == {2}
    assert len(complete_versions(spark, folder)) == 2
    assert {r.built for r in materialize_once(spark, folder, build).collect()} == {2}
    assert first.count() == 5


def _refresh(spark, folder, number):
    return materialize_once(spark, folder, lambda: spark.range(number + 1), refresh=True)


def test_refreshes_keep_storage_level_and_leased_versions(spark):
    folder = store_path(spark, "test_expiry", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert lease_latest(spark, folder) is None
    _refresh(spark, folder, 0)
    lease = lease_latest(spark, folder)
    old = lease.read()
    for i in range(1, 11):
        previous = _refresh(spark, folder, i)
        assert len(complete_versions(spark, folder)) <= store.KEPT_VERSIONS + 1
    assert old.count() == 1
    newest = _refresh(spark, folder, 11)
    assert (previous.count(), newest.count()) == (11, 12)
    lease.release()
    assert store.expire_versions(spark, folder) == [lease.version]
    assert len(complete_versions(spark, folder)) == store.KEPT_VERSIONS


def test_leases_run_out_and_other_writers_versions_stay(spark, monkeypatch):
    folder = store_path(spark, "test_leases", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    _refresh(spark, folder, 0)
    with lease_latest(spark, folder) as lease:
        for i in (1, 2):
            _refresh(spark, folder, i)
        assert store.superseded_versions(spark, folder) == []
        monkeypatch.setattr(store, "LEASE_SECONDS", -60)
        assert store.superseded_versions(spark, folder) == [lease.version]
        monkeypatch.setattr(store, "_written", set())  # as in a later session
        assert store.expire_versions(spark, folder) == []
        assert lease.read().count() == 1


def test_command_line_lists_every_job():
    from errorlens.__main__ import jobs

    found = jobs()
    for name in ("narrow_extract", "coastal_error_gap", "model_suite_scoreboard",
                 "kmeans_clusters", "null_profile", "stream_latest_sale_upsert"):
        assert name in found
    assert "assign_clusters" not in found


def test_materialize_once_as_csv(spark):
    folder = store_path(spark, "test_store_csv", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    built = []

    def build():
        built.append(1)
        return spark.createDataFrame([(1, None), (2, 0.5)], "k long, v double")

    first = materialize_once(spark, folder, build, fmt="csv")
    again = materialize_once(spark, folder, build, fmt="csv", schema=first.schema)
    assert len(built) == 1
    assert sorted(map(tuple, again.collect())) == [(1, None), (2, 0.5)]
