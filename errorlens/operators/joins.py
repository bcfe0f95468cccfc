"""Joins whose strategy depends on a checked size.

A side is broadcast only after its row count has been measured (or bounded)
below a limit; beyond the limit the join stays a shuffle join, which
adaptive query execution can still split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows of a side that is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000

_counted: dict[int, int] = {}


def checked_rows(df: DataFrame) -> int:
    """Row count of a (small) frame, remembered per logical plan."""
    key = df.semanticHash()
    if key not in _counted:
        _counted[key] = df.count()
    return _counted[key]


def check_many(frames: list[DataFrame]) -> None:
    """Measure the row counts of several small frames in one job."""
    todo = [df for df in frames if df.semanticHash() not in _counted]
    if not todo:
        return
    counts = None
    for i, df in enumerate(todo):
        part = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        counts = part if counts is None else counts.unionByName(part)
    for row in counts.collect():
        _counted[todo[row["i"]].semanticHash()] = row["n"]


def maybe_broadcast(df: DataFrame, rows: int | None = None,
                    max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count (given or measured) is within the limit."""
    n = checked_rows(df) if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def join_dimension(facts: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join a code lookup to the facts on ``key``; broadcast it when its size allows."""
    return facts.join(maybe_broadcast(dim), key, how)
