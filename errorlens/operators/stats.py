"""Statistics over DataFrames: segment means, rank-sum tests, correlations,
box-plot figures, histograms and column profiles.

Each statistic is one or two aggregate jobs whose result has a fixed size
(per segment, per column or per column pair); nothing proportional to the
data is brought to the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from errorlens.operators.quantiles import approx_quantiles, exact_quantiles, widen
from errorlens.operators.ranking import exclusive_prefix_sums


def segment_means(df: DataFrame, segments: Sequence[str], target: str,
                  count_name: str = "n", mean_name: str = "mean_error") -> DataFrame:
    """Rows and mean target per segment (null segments form their own group)."""
    return df.groupBy(*segments).agg(F.count(F.lit(1)).alias(count_name),
                                     F.avg(target).alias(mean_name))


def flag_shares(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Per flag: all rows, rows where it is true and their share (null without rows)."""
    wide = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(F.col(f)).alias(f"_f{i}") for i, f in enumerate(flags)])
    out = wide.select("rows", F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f"_f{i}").alias("flagged"))
        for i, f in enumerate(flags)])).alias("_s"))
    return out.select("_s.flag", "rows", "_s.flagged",
                      F.try_divide(F.col("_s.flagged").cast("double"),
                                   F.col("rows").cast("double")).alias("share"))


def coverage(df: DataFrame, predicates: dict, name: str = "predicate") -> DataFrame:
    """Rows each named predicate keeps, all counted in one scan (null counts as false)."""
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}")
                    for i, cond in enumerate(predicates.values())])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias(name), F.col(f"_c{i}").alias("rows"))
        for i, label in enumerate(predicates)])).alias("_p")).select("_p.*")


def rank_sum_test(df: DataFrame, flag: str, value: str, alpha: float = 0.05) -> DataFrame:
    """One-sided, tie-corrected Mann-Whitney test that flagged values are greater.

    For each distinct value with a flagged and b unflagged rows, t = a + b and
    B unflagged rows below it: U = sum a*(B + b/2), and with n = n1 + n2,
    sigma^2 = n1*n2/12 * (n + 1 - sum(t^3 - t)/(n*(n - 1))),
    z = (U - n1*n2/2 - 0.5)/sigma and p = erfc(z/sqrt 2)/2.  Rows with a null
    flag or value are left out.  The distinct-value table is ranked with
    bucketed running totals, so no task sorts the whole column; the single
    result row is finished on the driver, where ``math.erfc`` is available.
    """
    rows = df.where(F.col(flag).isNotNull() & F.col(value).isNotNull())
    freq = rows.groupBy(F.col(value).cast("double").alias("v")).agg(
        F.count_if(F.col(flag)).alias("a"), F.count_if(~F.col(flag)).alias("b"))
    ranked = exclusive_prefix_sums(freq, [], "v", ["b"])
    t = (F.col("a") + F.col("b")).cast("double")
    row = ranked.agg(
        F.coalesce(F.sum("a"), F.lit(0)).alias("n1"),
        F.coalesce(F.sum("b"), F.lit(0)).alias("n2"),
        F.coalesce(F.sum(F.col("a").cast("double")
                         * (F.col("b_below").cast("double") + F.col("b").cast("double") / 2)),
                   F.lit(0.0)).alias("u"),
        F.coalesce(F.sum(t * t * t - t), F.lit(0.0)).alias("ties"),
    ).collect()[0]
    n1, n2, u, ties = int(row["n1"]), int(row["n2"]), float(row["u"]), float(row["ties"])
    z = p = reject = None
    if n1 > 0 and n2 > 0:
        n = float(n1 + n2)
        var = n1 * n2 / 12.0 * (n + 1.0 - ties / (n * (n - 1.0)))
        if var > 0:
            sigma = math.sqrt(var)
            z = (u - n1 * n2 / 2.0 - 0.5) / sigma
            p = math.erfc(z / math.sqrt(2.0)) / 2.0
            reject = p < alpha
    schema = "n1 bigint, n2 bigint, u double, z double, p double, reject boolean"
    return df.sparkSession.createDataFrame([(n1, n2, u, z, p, reject)], schema)


def as_number(df: DataFrame, column: str):
    """A numeric view of a column: booleans count 1 for true and 0 for false."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit(1.0)).when(~c, F.lit(0.0))
    return c.cast("double")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns over pairwise-complete rows.

    One aggregate finds each column's mean.  A second one, by which columns a
    row has, sums the mean-shifted values and their products; rows with nulls
    or NaN fall into few such groups, each of which serves the pairs it has.
    r is null when either column is constant on the pair's rows or fewer than
    two rows remain, exactly 1 on the diagonal otherwise, and clamped to [-1, 1].
    """
    cols = list(columns)
    p = len(cols)
    values = df.select(*[F.nanvl(as_number(df, c), F.lit(None)).alias(f"_v{i}") for i, c in enumerate(cols)])
    means = values.agg(*[F.avg(f"_v{i}") for i in range(p)]).first()
    shifted = values.select(
        F.array(*[F.col(f"_v{i}").isNotNull() for i in range(p)]).alias("present"),
        *[F.coalesce(F.col(f"_v{i}") - F.lit(means[i]), F.lit(0.0)).alias(f"_v{i}") for i in range(p)])
    pairs = [(a, b) for a in range(p) for b in range(a, p)]
    groups = shifted.groupBy("present").agg(
        F.count(F.lit(1)), *[F.sum(f"_v{i}") for i in range(p)],
        *[F.sum(F.col(f"_v{a}") * F.col(f"_v{b}")) for a, b in pairs]).collect()
    n, sx, sxx, sxy = np.zeros((4, p, p))
    for present, rows_, *sums in groups:
        held = np.array(present, dtype=float)
        cross = np.zeros((p, p))
        for (a, b), total in zip(pairs, sums[p:]):
            cross[a, b] = cross[b, a] = total
        n += rows_ * np.outer(held, held)
        sx += np.outer(sums[:p], held)      # column a over rows where b is present
        sxx += np.outer(np.diag(cross), held)
        sxy += cross
    rows = []
    for a in range(p):
        for b in range(p):
            cnt = n[a, b]
            r = None
            if cnt >= 2:
                ssa = sxx[a, b] - sx[a, b] ** 2 / cnt   # column a over rows where b is present
                ssb = sxx[b, a] - sx[b, a] ** 2 / cnt
                cross = sxy[a, b] - sx[a, b] * sx[b, a] / cnt
                if ssa > 0 and ssb > 0:
                    r = 1.0 if a == b else float(max(-1.0, min(1.0, cross / np.sqrt(ssa * ssb))))
            rows.append((cols[a], cols[b], r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def box_summary(df: DataFrame, value: str, group_cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whisker ends and outlier counts of ``value`` per group.

    Whiskers end at the most extreme values within q1 - k*IQR and q3 + k*IQR,
    inclusive; outliers are values beyond the whiskers.  Exact grouped
    quartiles are joined back (a table of one row per group) for the
    conditional extremes and counts.
    """
    keys = list(group_cols)
    q = widen(exact_quantiles(df, [value], [0.25, 0.5, 0.75], keys),
              keys, {0.25: "q1", 0.5: "median", 0.75: "q3"})
    q = q.withColumns({"_lo": F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")),
                       "_hi": F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))})
    cond = None
    for c in keys:
        term = F.col(f"d.{c}").eqNullSafe(F.col(f"q.{c}"))
        cond = term if cond is None else cond & term
    v = F.col(f"d.{value}")
    joined = df.where(F.col(value).isNotNull()).alias("d").join(F.broadcast(q.alias("q")), cond)
    whiskers = joined.groupBy(*[F.col(f"q.{c}").alias(c) for c in keys]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("q.q1").alias("q1"), F.first("q.median").alias("median"),
        F.first("q.q3").alias("q3"),
        F.min(F.when(v >= F.col("q._lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("q._hi"), v)).alias("upper_whisker"),
        F.count_if(v < F.col("q._lo")).alias("_below"),
        F.count_if(v > F.col("q._hi")).alias("_above"),
    )
    # Values below the lower whisker are exactly those below q1 - k*IQR,
    # and likewise above, because the whisker is the extreme value inside.
    return whiskers.select(*keys, "rows", "q1", "median", "q3", "lower_whisker",
                           "upper_whisker", (F.col("_below") + F.col("_above")).alias("outliers"))


def histogram(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Equal-width bin counts per column, every bin present.

    With w = (max - min)/bins, bin i covers [min + (i-1)w, min + iw); the
    maximum falls into the last bin, and when max = min every value is in
    bin 1.  A value's bin is first estimated by division and then corrected
    against the bin edges as defined, so edge values land where the
    definition puts them.  Columns: column_name, bin, lower, upper, rows.
    """
    ranges = df.agg(*[F.min(F.col(c).cast("double")).alias(f"mn{i}") for i, c in enumerate(columns)],
                    *[F.max(F.col(c).cast("double")).alias(f"mx{i}") for i, c in enumerate(columns)]
                    ).collect()[0]
    spark = df.sparkSession
    edges, parts = [], []
    for i, c in enumerate(columns):
        mn, mx = ranges[f"mn{i}"], ranges[f"mx{i}"]
        if mn is None:
            continue
        w = (mx - mn) / bins
        for b in range(1, bins + 1):
            edges.append((c, b, mn + (b - 1) * w, mn + b * w))
        x = F.col(c).cast("double")
        if w == 0:
            idx = F.lit(1)
        else:
            guess = F.least(F.greatest(F.floor((x - F.lit(mn)) / F.lit(w)).cast("int") + 1,
                                       F.lit(1)), F.lit(bins))
            low = F.lit(mn) + (guess - 1).cast("double") * F.lit(w)
            high = F.lit(mn) + guess.cast("double") * F.lit(w)
            idx = (F.when(x < low, guess - 1)
                    .when((x >= high) & (guess < F.lit(bins)), guess + 1)
                    .otherwise(guess))
            idx = F.least(F.greatest(idx, F.lit(1)), F.lit(bins))
        parts.append(df.where(F.col(c).isNotNull()).select(
            F.lit(c).alias("column_name"), idx.alias("bin")))
    schema = "column_name string, bin int, lower double, upper double"
    frame = spark.createDataFrame(edges, schema)
    if not parts:
        return frame.withColumn("rows", F.lit(0).cast("long"))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    counts = stacked.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    return frame.join(F.broadcast(counts), ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: type, non-null count, missing count and missing percent (2 decimals)."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, c in enumerate(cols)])).alias("_p")
    out = wide.select("_rows", rows).select("_rows", "_p.*")
    missing = F.col("_rows") - F.col("non_null")
    pct = F.bround(F.try_divide(missing.cast("double") * F.lit(100.0),
                                F.col("_rows").cast("double")), 2)
    return out.select("column_name", "data_type", "non_null", missing.alias("missing"),
                      pct.alias("missing_pct"))


def exact_distinct(df: DataFrame, columns: Sequence[str], nulls_count: bool = False) -> DataFrame:
    """Distinct non-null values per column (plus one when a null occurs, if asked).

    One aggregate: Spark expands the rows once per distinct column and
    deduplicates (column, value) pairs map-side before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count_distinct(F.col(f"`{c}`")).alias(f"d{i}"),
                 F.count_if(F.col(f"`{c}`").isNull()).alias(f"z{i}")]
    wide = df.agg(*aggs)
    return wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(f"d{i}") + (F.when(F.col(f"z{i}") > 0, 1).otherwise(0)
                                     if nulls_count else F.lit(0))).cast("long").alias("distinct"))
        for i, c in enumerate(columns)])).alias("_d")).select(
        "_d.column_name", F.col("_rows").alias("rows"), "_d.distinct")


def sketch_input(df: DataFrame, column: str):
    """A column in a type the HLL sketch accepts, one-to-one with its values.

    Doubles become text (after adding 0.0, so -0.0 and 0.0 agree), dates their
    day number, booleans 0/1; text and integers pass through.
    """
    dtype = df.schema[column].dataType
    c = F.col(f"`{column}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (c + F.lit(0.0)).cast("string")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    if isinstance(dtype, T.BooleanType):
        return c.cast("int")
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return c
    return c.cast("string")


def approx_distinct(df: DataFrame, columns: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct non-null values per column, in one pass.

    A HyperLogLog sketch per column (2**14 buckets, about 0.8% standard error)
    is merged map-side.  A sketch of few values lists them, so small counts
    come out exact.
    """
    sketches = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(df, c), lg_config_k)).alias(f"_{i}")
                        for i, c in enumerate(columns)])
    return sketches.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(f"_{i}", F.lit(0)).cast("long").alias("approx_distinct"))
        for i, c in enumerate(columns)])).alias("_d")).select("_d.*")


def approx_column_quantiles(df: DataFrame, columns: Sequence[str], accuracy: int) -> DataFrame:
    """q25, median and q75 per column from ``percentile_approx``."""
    return widen(approx_quantiles(df, columns, [0.25, 0.5, 0.75], accuracy=accuracy),
                 ["column_name"], {0.25: "q25", 0.5: "median", 0.75: "q75"})
