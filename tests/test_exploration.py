"""Exploration jobs agree with their equivalent SQL; tests and matrices with brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from errorlens.plans import exploration as ex
from errorlens.plans import preparation as prep
from oracle import assert_same_rows

WITH_SQL = [
    (ex.coastal_error_gap, ex.COASTAL_ERROR_GAP_SQL),
    (ex.zone_error_gap, ex.ZONE_ERROR_GAP_SQL),
    (ex.error_tails, ex.ERROR_TAILS_SQL),
    (ex.tail_flag_prevalence, ex.TAIL_FLAG_PREVALENCE_SQL),
    (ex.error_by_county, ex.ERROR_BY_COUNTY_SQL),
    (ex.coastal_gap_by_county, ex.COASTAL_GAP_BY_COUNTY_SQL),
    (ex.flag_prevalence, ex.FLAG_PREVALENCE_SQL),
    (ex.quantile_trim, ex.QUANTILE_TRIM_SQL),
    (ex.error_box_summary, ex.ERROR_BOX_SUMMARY_SQL),
    (ex.feature_quantiles, ex.FEATURE_QUANTILES_SQL),
    (ex.feature_histograms, ex.FEATURE_HISTOGRAMS_SQL),
    (ex.county_counts, ex.COUNTY_COUNTS_SQL),
    (ex.prediction_error_spread, ex.PREDICTION_ERROR_SPREAD_SQL),
    (ex.point_density, ex.POINT_DENSITY_SQL),
    (ex.first_rows, ex.FIRST_ROWS_SQL),
    (ex.zone_error_profile, ex.ZONE_ERROR_PROFILE_SQL),
    (ex.band_extremes, ex.BAND_EXTREMES_SQL),
    (ex.coastal_flags_draft, ex.COASTAL_FLAGS_DRAFT_SQL),
    (ex.grid_sweep, ex.GRID_SWEEP_SQL),
    (ex.train_flag_gaps, ex.TRAIN_FLAG_GAPS_SQL),
    (ex.correlation_matrix, ex.CORRELATION_MATRIX_SQL),
    (ex.cardinality_profile, ex.CARDINALITY_PROFILE_SQL),
    (ex.westmost_extreme_row, ex.WESTMOST_EXTREME_ROW_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_matches_sql(spark, sf_medium, job, sql):
    assert_same_rows(job(spark, sf_medium), sf_medium, sql)


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def brute_rank_test(x, y):
    """Mann-Whitney U by pair counting, with the tie-corrected normal tail."""
    u = sum((xi > yj) + 0.5 * (xi == yj) for xi in x for yj in y)
    n1, n2 = len(x), len(y)
    n = n1 + n2
    _, counts = np.unique(np.concatenate([x, y]), return_counts=True)
    ties = float(np.sum(counts.astype(float) ** 3 - counts))
    sigma = math.sqrt(n1 * n2 / 12.0 * (n + 1 - ties / (n * (n - 1))))
    z = (u - n1 * n2 / 2 - 0.5) / sigma
    return u, z, math.erfc(z / math.sqrt(2)) / 2


@pytest.mark.parametrize("job,flag", [(ex.coastal_rank_test, "is_coastal"),
                                      (ex.zone_rank_test, "in_zone")])
def test_rank_test_matches_pair_counting(spark, sf_small, job, flag):
    rows = prep.prepared_table(spark, sf_small).select(flag, "prediction_error").collect()
    x = np.array([r[1] for r in rows if r[0]])
    y = np.array([r[1] for r in rows if not r[0]])
    got = job(spark, sf_small).collect()[0]
    assert (got.n1, got.n2) == (len(x), len(y))
    u, z, p = brute_rank_test(x, y)
    assert got.u == pytest.approx(u)
    assert got.z == pytest.approx(z, rel=1e-9, abs=1e-12)
    assert got.p == pytest.approx(p, rel=1e-9, abs=1e-15)
    assert got.reject == (p < 0.05)


def test_correlation_matrix_matches_numpy(spark, sf_medium):
    rows = prep.prepared_table(spark, sf_medium).select(*ex.CORRELATION_COLUMNS).collect()
    data = np.array([[float(v) for v in r] for r in rows])
    expected = np.corrcoef(data, rowvar=False)
    got = {(r.col_a, r.col_b): r.r for r in ex.correlation_matrix(spark, sf_medium).collect()}
    assert len(got) == 81
    for i, a in enumerate(ex.CORRELATION_COLUMNS):
        for j, b in enumerate(ex.CORRELATION_COLUMNS):
            if np.isnan(expected[i, j]):
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(expected[i, j], abs=1e-9)


def test_cardinality_profile(spark, sf_medium):
    rows = prep.prepared_table(spark, sf_medium).collect()
    got = {r.column_name: (r.rows, r.distinct) for r in ex.cardinality_profile(spark, sf_medium).collect()}
    for c in prep.PREPARED_COLUMNS:
        values = [r[c] for r in rows]
        distinct = len({v for v in values if v is not None}) + (1 if None in values else 0)
        assert got[c] == (len(rows), distinct)


def test_approximate_results_within_bounds(spark, sf_medium):
    rows = prep.prepared_table(spark, sf_medium).collect()
    n = len(rows)
    for r in ex.approx_feature_quantiles(spark, sf_medium).collect():
        values = np.array([float(x[r.column_name]) for x in rows])
        for p, v in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            assert np.sum(values < v) <= p * n + 0.001 * n
            assert np.sum(values <= v) >= p * n - 0.001 * n
    exact = {c: len({x[c] for x in rows if x[c] is not None}) for c in prep.PREPARED_COLUMNS}
    for r in ex.approx_distinct_counts(spark, sf_medium).collect():
        assert abs(r.approx_distinct - exact[r.column_name]) <= 0.05 * exact[r.column_name]


def test_westmost_row(spark, sf_medium):
    got = ex.westmost_extreme_row(spark, sf_medium).collect()
    assert len(got) == 1
    clean = prep.clean_extract(spark, sf_medium).collect()
    west = min(r.longitude for r in clean)
    assert got[0].longitude == west


def test_train_flag_gaps_cover_train_rows(spark, sf_medium):
    got = ex.train_flag_gaps(spark, sf_medium).collect()
    train = prep.prepare_dataset(spark, sf_medium).where("split = 'train'").count()
    for flag in ("is_coastal", "in_zone"):
        assert sum(r.rows for r in got if r.flag == flag) == train
