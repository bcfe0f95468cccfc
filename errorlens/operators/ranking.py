"""Ordered running totals computed without a global sort in one task.

A running total over a whole table (how many rows lie below each value) is
the core of exact quantiles and of rank tests.  An unpartitioned window
would pull every row into a single task, so instead:

1. the caller first reduces its rows to distinct ``(keys, value)`` rows with
   counts, which a map-side partial aggregate shrinks before any shuffle;
2. approximate quantiles of the distinct values cut each key's value range
   into ``buckets`` ranges of similar size;
3. per-bucket totals (a table of at most keys x buckets rows) give each
   bucket's offset;
4. a window partitioned by (keys, bucket) adds the running total inside
   each bucket, so every task holds only about 1/buckets of a key's values.

A hot value is a single distinct row however many rows carry it, so
skewed data does not concentrate work.

When a measured (approximate) distinct count shows that every key has at
most ``direct_limit`` distinct values, a plain window partitioned by the
keys is used: each task then holds at most that many rows, a bound that
comes from the data rather than an assumption.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKETS = 256
DIRECT_LIMIT = 500_000
_BOUNDARY_ACCURACY = 10000


def widest_group(df: DataFrame, keys: Sequence[str], value: str) -> int:
    """Upper estimate of the largest number of distinct ``value``s in one key group.

    HyperLogLog estimate with 5% relative error, inflated by 20% so that it
    bounds the true count; 0 when ``df`` is empty.
    """
    per_key = df.groupBy(*keys).agg(F.approx_count_distinct(value, 0.05).alias("_d"))
    widest = per_key.agg(F.max("_d")).first()[0]
    return 0 if widest is None else int(widest * 1.2) + 1


def exclusive_prefix_sums(freq: DataFrame, keys: Sequence[str], order: str,
                          weights: Sequence[str], buckets: int = DEFAULT_BUCKETS,
                          direct_limit: int = DIRECT_LIMIT,
                          bucket_by: str | None = None) -> DataFrame:
    """Add ``<w>_below``: the sum of ``w`` over rows of the same keys with a smaller ``order``.

    ``freq`` must hold one row per distinct (keys, order) value.  Null keys
    form their own group.  The tables of boundaries and offsets grow with the
    number of groups, so they carry no broadcast hint: adaptive execution
    broadcasts them when their measured size allows.  ``bucket_by`` names a numeric column that orders rows
    like ``order`` does, or at least never against it (for example the
    leading field of a struct ``order``); it places the bucket boundaries
    and defaults to ``order`` itself.
    """
    bucket_by = bucket_by or order
    keys = list(keys)
    if not keys:
        # A generated constant key: a plain literal would be folded away by
        # the optimizer and turn the joins below into cartesian products.
        keyed = freq.withColumn("_key", F.explode(F.array(F.lit(0))))
        out = exclusive_prefix_sums(keyed, ["_key"], order, weights, buckets, direct_limit,
                                    bucket_by)
        return out.drop("_key")
    widest = widest_group(freq, keys, order)
    if widest <= direct_limit:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1)
        return freq.select(*freq.columns, *[
            F.coalesce(F.sum(w).over(before), F.lit(0)).alias(f"{w}_below") for w in weights])
    probs = [i / buckets for i in range(1, buckets)]
    bounds = freq.groupBy(*keys).agg(
        F.percentile_approx(bucket_by, probs, _BOUNDARY_ACCURACY).alias("_bounds"))
    tagged = (
        freq.alias("f")
        .join(bounds.alias("b"),
              _null_safe(keys, "f", "b"), "inner")
        .select(*[F.col(f"f.{c}") for c in freq.columns], F.col("b._bounds"))
        .withColumn("_bucket",
                    F.size(F.filter("_bounds", lambda x: x < F.col(bucket_by))))
        .drop("_bounds")
    )
    per_bucket = tagged.groupBy(*keys, "_bucket").agg(
        *[F.sum(w).alias(f"_bt_{w}") for w in weights])
    # The offset table has at most keys x buckets rows, so its window is cheap.
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{w}").over(before), F.lit(0)).alias(f"_off_{w}")
          for w in weights])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = tagged.select(
        "*", *[F.coalesce(F.sum(w).over(inside), F.lit(0)).alias(f"_in_{w}") for w in weights])
    joined = (
        local.alias("l")
        .join(offsets.alias("o"),
              _null_safe(keys + ["_bucket"], "l", "o"), "inner")
    )
    return joined.select(
        *[F.col(f"l.{c}") for c in freq.columns],
        *[(F.col(f"l._in_{w}") + F.col(f"o._off_{w}")).alias(f"{w}_below") for w in weights],
    )


def _null_safe(keys: Sequence[str], left: str, right: str):
    cond = None
    for k in keys:
        term = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = term if cond is None else cond & term
    return cond
