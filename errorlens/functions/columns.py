"""Scalar column transforms: casts, code decoding, grid snapping, boxes.

All of these build JVM-side Column expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from errorlens.presets import Grid


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_to_long(c) -> Column:
    """Double to long, truncating toward zero (2.7 -> 2, -2.7 -> -2)."""
    return _col(c).cast("long")


def decode_codes(c, names: Mapping[int, str]) -> Column:
    """Map a numeric code, truncated to an integer, to its name; null otherwise.

    A code such as 6037.0 decodes through its integer value, never through
    its text, so '6037.0' and '6037' cannot disagree.
    """
    code = truncate_to_long(c)
    expr = None
    for key, name in names.items():
        branch = (F.when(code == F.lit(key), F.lit(name)) if expr is None
                  else expr.when(code == F.lit(key), F.lit(name)))
        expr = branch
    return expr.otherwise(F.lit(None).cast("string"))


def inverted_flag(c) -> Column:
    """Encode a boolean as 0 for true and 1 for false (null stays null)."""
    return F.when(_col(c), F.lit(0.0)).when(~_col(c), F.lit(1.0))


def snap_to_grid(c, grid: Grid) -> Column:
    """Integer cell of a microdegree coordinate on ``grid``.

    The cell is rint(x / divisor * 10**digits): divide first, then scale,
    both in double arithmetic, and round half to even.  Grouping on this
    integer id is exact, unlike grouping on a rounded double.
    """
    x = _col(c).cast("double")
    return F.rint(x / F.lit(grid.divisor) * F.lit(grid.scale)).cast("long")


def in_box(lat, lon, lat_low, lat_high, lon_low, lon_high) -> Column:
    """True when the point lies strictly inside the box (all bounds exclusive)."""
    la, lo = _col(lat), _col(lon)
    return (la > lat_low) & (la < lat_high) & (lo > lon_low) & (lo < lon_high)


def in_any_box(lat, lon, boxes: Iterable[tuple]) -> Column:
    """True when the point lies strictly inside at least one box.

    ``boxes`` holds (name, lat_low, lat_high, lon_low, lon_high) tuples.  This is
    an OR of range predicates, so overlapping boxes never duplicate a row.
    """
    expr = None
    for _, a, b, c, d in boxes:
        term = in_box(lat, lon, a, b, c, d)
        expr = term if expr is None else (expr | term)
    return F.coalesce(expr, F.lit(False))


def any_of(choices: Mapping[str, Iterable]) -> Column:
    """True when any column equals one of its listed values; nulls match nothing.

    ``choices`` maps a column name to the values that qualify (exact,
    case-sensitive text).
    """
    expr = None
    for column, values in choices.items():
        term = F.coalesce(F.col(column).isin(list(values)), F.lit(False))
        expr = term if expr is None else expr | term
    return F.coalesce(expr, F.lit(False))
