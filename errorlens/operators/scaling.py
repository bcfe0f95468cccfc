"""Standardization fitted on one subset and applied to every row.

The fit is one aggregate (mean and population standard deviation per
column) whose few numbers come back to the driver; applying it is plain
column arithmetic with literals.  A constant column is divided by 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Standardizer:
    """Fitted statistics: per column (n, mean, std, divisor)."""

    columns: tuple[str, ...]
    n: int
    mean: dict[str, float | None]
    std: dict[str, float | None]

    def divisor(self, c: str) -> float | None:
        s = self.std[c]
        if s is None:
            return None
        return 1.0 if s == 0 else s

    def subset(self, columns: Sequence[str]) -> "Standardizer":
        """The same fitted statistics restricted to some columns."""
        return Standardizer(tuple(columns), self.n, {c: self.mean[c] for c in columns},
                            {c: self.std[c] for c in columns})

    def apply(self, df: DataFrame, suffix: str = "_scaled",
              sources: dict[str, str] | None = None) -> DataFrame:
        """Add ``<column><suffix>`` = (value - mean) / divisor for every column.

        ``sources`` optionally maps a fitted name to the input column holding
        its values (for example an encoded flag).
        """
        sources = sources or {}
        exprs = {}
        for c in self.columns:
            src = F.col(sources.get(c, c)).cast("double")
            m, d = self.mean[c], self.divisor(c)
            exprs[f"{c}{suffix}"] = (F.lit(None).cast("double") if m is None
                                     else (src - F.lit(m)) / F.lit(d))
        return df.withColumns(exprs)

    def table(self, spark) -> DataFrame:
        rows = [(c, self.n, self.mean[c], self.std[c], self.divisor(c)) for c in self.columns]
        return spark.createDataFrame(
            rows, "feature string, n_train bigint, mean double, std double, divisor double")


def fit_standardizer(df: DataFrame, columns: Sequence[str],
                     sources: dict[str, str] | None = None) -> Standardizer:
    """Mean and population standard deviation of each column over ``df``."""
    sources = sources or {}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        x = F.col(sources.get(c, c)).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    return Standardizer(tuple(columns), row["_n"],
                        {c: row[f"m{i}"] for i, c in enumerate(columns)},
                        {c: row[f"s{i}"] for i, c in enumerate(columns)})
