"""Exact and approximate quantiles of one or many columns, optionally per group.

Exact quantiles interpolate linearly: for probability p over n sorted values
the result sits at position p*(n-1), between the neighbouring order
statistics.  Spark's ``percentile`` aggregate would gather every distinct
value of a group into one task; here values are first reduced to distinct
(group, column, value) counts, ranked with bucketed running totals
(:mod:`errorlens.operators.ranking`), and only the two order statistics
around each wanted position are picked out.  No step holds more than a
bucket of one group's distinct values.

When a measured distinct count shows that every group has at most
``direct_limit`` distinct values, Spark's own ``percentile`` aggregate is
used instead: its per-group state is a map of distinct values to counts, so
its memory is bounded by that measured count, and it needs a single job.

Approximate quantiles use ``percentile_approx``, whose bounded-memory sketch
is merged map-side; each answer is a value of the column whose rank is
within n/accuracy of the wanted rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errorlens.operators.ranking import (
    DEFAULT_BUCKETS,
    DIRECT_LIMIT,
    exclusive_prefix_sums,
    widest_group,
)


def long_values(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into (group..., column_name, v) rows, dropping nulls."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in columns
    ])).alias("_kv")
    return (df.select(*group_cols, pairs)
              .select(*group_cols, "_kv.column_name", "_kv.v")
              .where(F.col("v").isNotNull()))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    group_cols: Sequence[str] = (),
                    buckets: int = DEFAULT_BUCKETS,
                    direct_limit: int = DIRECT_LIMIT,
                    distinct_bound: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles, one row per (group..., column_name, p).

    Columns: the group columns, column_name, p, n (non-null values) and quantile.
    A group or column without values produces no rows.  ``distinct_bound``
    is an already known upper bound on the distinct values of any group
    (for example measured on a superset of the rows); without it the bound
    is measured here.
    """
    keys = [*group_cols, "column_name"]
    long = long_values(df, columns, group_cols)
    widest = distinct_bound if distinct_bound is not None else widest_group(long, keys, "v")
    if widest <= direct_limit:
        return _direct_quantiles(long, keys, probs)
    freq = long.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("w"))
    ranked = exclusive_prefix_sums(freq, keys, "v", ["w"], buckets, direct_limit)
    sizes = freq.groupBy(*keys).agg(F.sum("w").alias("n"))
    wanted = (
        sizes.select(*keys, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
        .withColumn("_pos", F.col("p") * (F.col("n") - F.lit(1)).cast("double"))
        .withColumn("_lo", F.floor("_pos").cast("long"))
        .withColumn("_frac", F.col("_pos") - F.col("_lo").cast("double"))
        .withColumn("_pick", F.explode(F.array(
            F.struct(F.col("_lo").alias("k"), F.lit(False).alias("hi")),
            F.struct(F.least(F.col("_lo") + 1, F.col("n") - 1).alias("k"), F.lit(True).alias("hi")),
        )))
        .select(*keys, "n", "p", "_pos", "_lo", "_frac", "_pick.k", "_pick.hi")
    )
    cond = None
    for k in keys:
        term = F.col(f"r.{k}").eqNullSafe(F.col(f"q.{k}"))
        cond = term if cond is None else cond & term
    cond = cond & (F.col("r.w_below") <= F.col("q.k")) & (
        F.col("q.k") < F.col("r.w_below") + F.col("r.w"))
    picked = ranked.alias("r").join(wanted.alias("q"), cond, "inner").select(
        *[F.col(f"q.{k}").alias(k) for k in keys], "q.n", "q.p", "q._pos", "q._lo", "q._frac",
        "q.hi", "r.v")
    out = picked.groupBy(*keys, "p", "n", "_pos", "_lo", "_frac").agg(
        F.max(F.when(~F.col("hi"), F.col("v"))).alias("_vlo"),
        F.max(F.when(F.col("hi"), F.col("v"))).alias("_vhi"),
    )
    # The weights and their order are those of Spark's percentile: both ways give the same doubles.
    value = ((F.col("_lo") + 1).cast("double") - F.col("_pos")) * F.col("_vlo") + F.col("_frac") * F.col("_vhi")
    same = (F.col("_frac") == 0) | (F.col("_vlo") == F.col("_vhi"))
    return out.select(*keys, "p", "n", F.when(same, F.col("_vlo"))
                      .otherwise(value).alias("quantile"))


def _direct_quantiles(long: DataFrame, keys: list[str], probs: Sequence[float]) -> DataFrame:
    agg = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("v", F.array(*[F.lit(float(p)) for p in probs])).alias("_q"))
    return agg.select(*keys, "n", F.posexplode("_q").alias("_i", "quantile")).select(
        *keys, F.element_at(F.array(*[F.lit(float(p)) for p in probs]),
                            F.col("_i") + 1).alias("p"), "n", "quantile")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     group_cols: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """``percentile_approx`` quantiles in the same long layout as ``exact_quantiles``."""
    keys = [*group_cols, "column_name"]
    agg = long_values(df, columns, group_cols).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [float(p) for p in probs], accuracy).alias("_q"))
    return agg.select(*keys, "n", F.posexplode("_q").alias("_i", "quantile")).select(
        *keys, F.element_at(F.array(*[F.lit(float(p)) for p in probs]),
                            F.col("_i") + 1).alias("p"), "n", "quantile")


def collect_quantiles(long: DataFrame, keys: Sequence[str] = ("column_name",)) -> dict:
    """Bring a small quantile table to the driver as {(keys..., p): (n, value)}."""
    out = {}
    for row in long.collect():
        out[tuple(row[k] for k in keys) + (row["p"],)] = (row["n"], row["quantile"])
    return out


def widen(long: DataFrame, keys: Sequence[str], names: dict[float, str]) -> DataFrame:
    """One row per key with a column per probability, named by ``names``."""
    return long.groupBy(*keys).agg(*[
        F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(name)
        for p, name in names.items()
    ])
