"""Column expressions shared by the operators."""

from errorlens.functions.columns import (
    any_of,
    decode_codes,
    in_any_box,
    in_box,
    inverted_flag,
    snap_to_grid,
    truncate_to_long,
)

__all__ = [
    "any_of",
    "decode_codes",
    "in_any_box",
    "in_box",
    "inverted_flag",
    "snap_to_grid",
    "truncate_to_long",
]
