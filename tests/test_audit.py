"""Source audits and alternative extracts agree with SQL or with their stated laws."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from errorlens.plans import audit
from errorlens.plans import preparation as prep
from errorlens.sources import extract
from errorlens.sources.tables import LOOKUPS, read_table
from oracle import assert_same_rows

WITH_SQL = [
    (audit.latest_sale_per_parcel, audit.LATEST_SALE_PER_PARCEL_SQL),
    (audit.repeat_sale_parcels, audit.REPEAT_SALE_PARCELS_SQL),
    (audit.duplicate_parcel_records, audit.DUPLICATE_PARCEL_RECORDS_SQL),
    (audit.unmatched_lookup_codes, audit.UNMATCHED_LOOKUP_CODES_SQL),
    (audit.filter_any_of, audit.FILTER_ANY_OF_SQL),
    (audit.filter_coverage, audit.FILTER_COVERAGE_SQL),
    (audit.wide_extract, audit.WIDE_EXTRACT_SQL),
    (audit.null_profile, audit.NULL_PROFILE_SQL),
    (audit.prune_sparse_columns, audit.PRUNE_SPARSE_COLUMNS_SQL),
    (audit.stage_row_counts, audit.STAGE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("where", ["sf_medium", "odd_dir"])
def test_job_matches_sql(spark, request, where, job, sql):
    base = request.getfixturevalue(where)
    assert_same_rows(job(spark, base), base, sql)


def test_one_sale_per_parcel(spark, odd_dir):
    got = audit.one_sale_per_parcel(spark, odd_dir)
    narrow = prep.narrow_extract(spark, odd_dir)
    rows = got.collect()
    assert len(rows) == len({r.parcelid for r in rows})
    assert len(rows) == narrow.select("parcelid").distinct().count()
    assert got.exceptAll(narrow).count() == 0
    best = {}
    for r in narrow.collect():
        key = (r.transactiondate, r.transaction_id)
        best[r.parcelid] = max(best.get(r.parcelid, key), key)
    for r in rows:
        assert (r.transactiondate, r.transaction_id) == best[r.parcelid]


def test_csv_round_trip_is_lossless(spark, odd_dir):
    back = audit.extract_csv_round_trip(spark, odd_dir)
    narrow = prep.narrow_extract(spark, odd_dir)
    assert back.columns == ["row_key"] + narrow.columns
    assert back.select("row_key").distinct().count() == back.count()
    assert Counter(map(tuple, back.drop("row_key").collect())) == Counter(map(tuple, narrow.collect()))


def test_wide_extract_profile_and_pruning(spark, sf_medium):
    wide = audit.wide_extract(spark, sf_medium)
    assert len(wide.columns) == 69
    profile = audit.null_profile(spark, sf_medium).collect()
    rows = wide.count()
    assert len(profile) == 69
    for r in profile:
        assert r.non_null + r.missing == rows
    tiers = audit.prune_sparse_columns(spark, sf_medium).collect()
    kept = [r.column_name for r in tiers if r.kept]
    assert all(r.tier == "low" for r in tiers if r.kept)
    pruned = audit.pruned_wide_extract(spark, sf_medium)
    assert pruned.columns == [c for c in wide.columns if c in kept]
    # Each parcel keeps only its latest sale date.
    dates = wide.groupBy("parcelid").agg(F.countDistinct("transactiondate").alias("d"))
    assert dates.where("d > 1").count() == 0


def test_stage_row_counts(spark, sf_medium):
    got = {r.stage: r.rows for r in audit.stage_row_counts(spark, sf_medium).collect()}
    assert got["narrow_extract"] == prep.narrow_extract(spark, sf_medium).count()
    assert got["narrow_extract"] >= got["complete_rows"] >= got["outlier_filtered"]
    assert got["in_zone"] >= got["coastal"]


def test_wide_extract_reads_properties_once(spark, sf_small):
    tables = {name: read_table(spark, sf_small, name) for name in (*LOOKUPS, "unique_properties")}
    rows = extract.wide_extract(read_table(spark, sf_small, "properties_2017"), read_table(spark, sf_small, "predictions_2017"),
                                tables, tables["unique_properties"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == len(tables) + 3  # properties once, the small sales table twice
