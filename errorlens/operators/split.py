"""Reproducible train / validate / test split by hashing a row key.

Each row's share u in [0, 1) is the first eight hex digits of
md5("<seed>:<key>") over 2**32.  The label depends only on the row's own key,
so it needs no shuffle, no global sort and no row positions, and the same
input gives the same labels however it is partitioned or re-executed after
a lost executor.  Rows that share a key (repeated rows) share a split, so a
copy can never leak from train into a held-out split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_share(key_cols: Sequence[str], seed: int) -> Column:
    """Uniform share in [0, 1) from the md5 of the seed and the key columns."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols])
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("double") / F.lit(float(2 ** 32))


def hash_split(df: DataFrame, key_cols: Sequence[str], seed: int = 123,
               test_share: float = 0.2, validate_share_of_rest: float = 0.25,
               name: str = "split") -> DataFrame:
    """Label rows 'test' (``test_share``), 'validate' (that share of the rest) or 'train'."""
    u = hash_share(key_cols, seed)
    validate_cut = test_share + (1.0 - test_share) * validate_share_of_rest
    label = (F.when(u < F.lit(test_share), F.lit("test"))
             .when(u < F.lit(validate_cut), F.lit("validate"))
             .otherwise(F.lit("train")))
    return df.withColumn(name, label)


def exact_hash_split(df: DataFrame, key_cols: Sequence[str], seed: int = 123,
                     test_share: float = 0.2, validate_share_of_rest: float = 0.25,
                     name: str = "split", direct_limit: int | None = None) -> DataFrame:
    """Split with exact sizes: test = ceil(test_share * n), validate =
    ceil(validate_share_of_rest * (n - test)), train the rest.

    Rows are ordered by their hash share, then by every column, so the order
    depends only on the rows themselves.  Identical rows are collapsed to one
    row with a count, ranked with bucketed running totals (no task sorts the
    table), and expanded back with a generator, each copy taking the next
    position.  The result is the input multiset with a label per row.
    """
    import math

    from errorlens.operators.ranking import exclusive_prefix_sums

    cols = list(df.columns)
    share = hash_share(key_cols, seed)
    packed = df.select(F.struct(share.alias("_u"), *[F.col(f"`{c}`") for c in cols]).alias("_row"))
    groups = packed.groupBy("_row").agg(F.count(F.lit(1)).alias("_w")).withColumn(
        "_u", F.col("_row._u"))
    n = groups.agg(F.sum("_w")).collect()[0][0] or 0
    n_test = math.ceil(test_share * n - 1e-9)
    n_validate = math.ceil(validate_share_of_rest * (n - n_test) - 1e-9)
    buckets = max(256, int(n // 1_000_000) + 1)
    extra = {} if direct_limit is None else {"direct_limit": direct_limit}
    ranked = exclusive_prefix_sums(groups, [], "_row", ["_w"], buckets, bucket_by="_u", **extra)
    copies = ranked.select("_row", F.explode(F.sequence(F.lit(0), F.col("_w") - 1)).alias("_i"),
                           "_w_below")
    position = F.col("_w_below") + F.col("_i")
    label = (F.when(position < F.lit(n_test), F.lit("test"))
             .when(position < F.lit(n_test + n_validate), F.lit("validate"))
             .otherwise(F.lit("train")))
    return copies.select(*[F.col(f"_row.`{c}`").alias(c) for c in cols], label.alias(name))
