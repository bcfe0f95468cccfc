"""Property-based checks of the ranking operators on generated small inputs."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from errorlens.operators.quantiles import exact_quantiles
from errorlens.operators.stats import rank_sum_test

VALUES = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float),
                            st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60)
SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(values=VALUES, p=st.sampled_from([0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]))
def test_exact_quantiles_match_numpy(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    present = np.array([v for v in values if v is not None])
    for limit in (0, 10**6):
        got = exact_quantiles(df, ["x"], [p], buckets=4, direct_limit=limit).collect()
        if len(present) == 0:
            assert got == []
        else:
            assert got[0].n == len(present)
            assert got[0].quantile == pytest.approx(float(np.quantile(present, p)),
                                                    rel=1e-9, abs=1e-9)


@SLOW
@given(x=st.lists(st.integers(0, 6).map(float), min_size=1, max_size=25),
       y=st.lists(st.integers(0, 6).map(float), min_size=1, max_size=25))
def test_rank_sum_u_matches_pair_counting(spark, x, y):
    rows = [(True, v) for v in x] + [(False, v) for v in y]
    got = rank_sum_test(spark.createDataFrame(rows, "f boolean, e double"), "f", "e").collect()[0]
    u = sum((a > b) + 0.5 * (a == b) for a in x for b in y)
    assert (got.n1, got.n2) == (len(x), len(y))
    assert got.u == pytest.approx(u)
    if got.z is not None:
        assert 0.0 <= got.p <= 1.0
