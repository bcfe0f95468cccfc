"""Row completeness and typed projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.na.drop("any", subset=list(columns) if columns else None)
