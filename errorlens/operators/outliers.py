"""Interquartile-range outlier removal and quantile trims.

``iqr_filter`` removes, column by column and in the given order, the rows
outside the strict bounds q1 - k*IQR < x < q3 + k*IQR, each pass computing
its quartiles on the survivors of the previous pass.  Order matters and a
column whose q1 equals q3 removes every row.  The quartiles of each pass are
a fixed-size result brought to the driver and applied as literals, so the
plan stays a short chain of filters over one input instead of growing a
join per pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errorlens.operators.quantiles import approx_quantiles, collect_quantiles, exact_quantiles


@dataclass
class OutlierPass:
    """One pass of the filter: its column, quartiles and bounds."""

    pass_no: int
    column: str
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None

    def keep(self) -> Column:
        if self.lower is None or self.upper is None:
            return F.lit(False)
        c = F.col(self.column)
        return F.coalesce((c > F.lit(self.lower)) & (c < F.lit(self.upper)), F.lit(False))


def quartiles(df: DataFrame, column: str, approximate: bool = False,
              accuracy: int = 10000, distinct_bound: int | None = None
              ) -> tuple[float | None, float | None]:
    """(q1, q3) of one column: exact with interpolation, or approximate."""
    if approximate:
        long = approx_quantiles(df, [column], [0.25, 0.75], accuracy=accuracy)
    else:
        long = exact_quantiles(df, [column], [0.25, 0.75], distinct_bound=distinct_bound)
    got = collect_quantiles(long)
    q1 = got.get((column, 0.25), (0, None))[1]
    q3 = got.get((column, 0.75), (0, None))[1]
    return q1, q3


def distinct_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Upper estimates of each column's distinct values, in one aggregate."""
    row = df.agg(*[F.approx_count_distinct(F.col(c), 0.05).alias(f"_{i}")
                   for i, c in enumerate(columns)]).collect()[0]
    return {c: int((row[f"_{i}"] or 0) * 1.2) + 1 for i, c in enumerate(columns)}


def iqr_filter(df: DataFrame, columns: Sequence[str], k: float = 1.5,
               approximate: bool = False, accuracy: int = 10000
               ) -> tuple[DataFrame, list[OutlierPass]]:
    """Sequential strict IQR filter; returns the survivors and each pass's bounds.

    Distinct counts are measured once on the input: every later pass sees a
    subset of its rows, so the same bound holds for all passes.
    """
    current = df
    passes: list[OutlierPass] = []
    bounds = {} if approximate else distinct_bounds(df, columns)
    for i, column in enumerate(columns, start=1):
        q1, q3 = quartiles(current, column, approximate, accuracy, bounds.get(column))
        if q1 is None or q3 is None:
            step = OutlierPass(i, column, None, None, None, None)
        else:
            iqr = q3 - q1
            step = OutlierPass(i, column, q1, q3, q1 - k * iqr, q3 + k * iqr)
        passes.append(step)
        current = current.where(step.keep())
    return current, passes


def pass_report(df: DataFrame, passes: Sequence[OutlierPass]) -> DataFrame:
    """Rows in and out of every pass, counted in one scan of the filter's input."""
    counts = [F.count(F.lit(1)).alias("_in_1")]
    cond = None
    for step in passes:
        cond = step.keep() if cond is None else cond & step.keep()
        counts.append(F.count_if(cond).alias(f"_out_{step.pass_no}"))
    row = df.agg(*counts).collect()[0]
    records = []
    rows_in = row["_in_1"]
    for step in passes:
        rows_out = row[f"_out_{step.pass_no}"]
        records.append((step.pass_no, step.column, rows_in, step.q1, step.q3,
                        step.lower, step.upper, rows_out))
        rows_in = rows_out
    schema = ("pass int, column_name string, rows_in bigint, q1 double, q3 double, "
              "lower double, upper double, rows_out bigint")
    return df.sparkSession.createDataFrame(records, schema)


def removed_rows(df: DataFrame, passes: Sequence[OutlierPass], keep: Sequence[str]) -> DataFrame:
    """Rows the filter removes, each with the first pass that removed it.

    Columns: pass, column_name, side ('low' at or below the lower bound,
    'high' at or above the upper bound, 'missing' for a null value or
    bound), value, then ``keep``.  With the survivors these rows make up
    the input exactly.
    """
    first = None
    for step in passes:
        hit = ~step.keep()
        first = (F.when(hit, F.lit(step.pass_no)) if first is None
                 else first.when(hit, F.lit(step.pass_no)))
    tagged = df.withColumn("pass", first.cast("int")).where(F.col("pass").isNotNull())
    name = F.lit(None).cast("string")
    value = F.lit(None).cast("double")
    side = F.lit("missing")
    for step in reversed(passes):
        at = F.col("pass") == F.lit(step.pass_no)
        v = F.col(step.column).cast("double")
        name = F.when(at, F.lit(step.column)).otherwise(name)
        value = F.when(at, v).otherwise(value)
        if step.lower is not None:
            side = (F.when(at & (v <= F.lit(step.lower)), F.lit("low"))
                     .when(at & (v >= F.lit(step.upper)), F.lit("high"))
                     .otherwise(side))
    return tagged.select("pass", name.alias("column_name"), side.alias("side"),
                         value.alias("value"), *keep)


def quantile_trim(df: DataFrame, column: str, trims: dict[str, tuple[float, float]]) -> DataFrame:
    """Rows strictly between two exact quantiles of ``column``, once per trim.

    ``trims`` maps a label to (low probability, high probability).  The
    result carries a ``trim`` column first, then the input columns.
    """
    probs = sorted({p for pair in trims.values() for p in pair})
    got = collect_quantiles(exact_quantiles(df, [column], probs))
    parts = []
    for label, (lo, hi) in trims.items():
        qlo = got.get((column, float(lo)), (0, None))[1]
        qhi = got.get((column, float(hi)), (0, None))[1]
        keep = (F.lit(False) if qlo is None or qhi is None
                else (F.col(column) > F.lit(qlo)) & (F.col(column) < F.lit(qhi)))
        parts.append(df.where(keep).select(F.lit(label).alias("trim"), *df.columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
