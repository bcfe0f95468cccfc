"""Ordered views: the first rows in a stated order, and the extreme row.

Both are top-k plans (``TakeOrderedAndProject``): every partition keeps its
own best k rows and only those are merged, so no step sorts the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def first_rows(df: DataFrame, order: Sequence[Column], n: int = 10,
               position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` (which should break every tie), numbered from 1."""
    top = df.orderBy(*order).limit(n)
    # The window runs over the n rows kept by the limit, never over the table.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position),
                      *df.columns)


def extreme_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """One row that comes first in ``order``, e.g. the westmost, then northernmost."""
    return df.orderBy(*order).limit(1)
