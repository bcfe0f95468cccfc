"""Hash the words of many texts at once with NumPy, straight from Arrow's text buffers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed in one go; larger single texts still go whole.
SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Byte tables: 0 marks a separator, other bytes are kept with A-Z lower-cased.
#: Words between white space (space and the controls 9 to 13).
SPACED = _LOWER.copy()
SPACED[[9, 10, 11, 12, 13, 32]] = 0
#: The same with letters as they are.
EXACT = np.arange(256, dtype=np.uint8)
EXACT[[9, 10, 11, 12, 13, 32]] = 0
#: Words of letters and digits; every character beyond ASCII belongs to a word.
ALNUM = _LOWER.copy()
ALNUM[[i for i in range(128) if not chr(i).isalnum()]] = 0

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a run of texts, the first of which has number `first`.

    bounds cuts hashes by text. data is the texts' bytes, cuts their limits in it,
    and starts and sizes say where in data each word lies.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    cuts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finisher)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _hashed(first: int, data: np.ndarray, cuts: np.ndarray, table: np.ndarray) -> Words:
    kept = table[data]
    inside = np.zeros(len(kept) + 1, bool)
    np.not_equal(kept, 0, out=inside[1:])
    begins = inside[1:] & ~inside[:-1]
    inner = cuts[cuts < len(kept)]
    begins[inner] = inside[1:][inner]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, cuts)
    if not len(starts):
        return Words(first, np.empty(0, np.uint64), bounds, data, cuts, starts, starts)
    sizes = np.add.reduceat(inside[1:].view(np.int8), starts, dtype=np.int64)
    place = np.arange(len(kept))
    place[: starts[0]] = 0
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(kept))))
    spread = kept * _powers(int(place.max()) + 1)[place]
    return Words(first, mix(np.add.reduceat(spread, starts)), bounds, data, cuts, starts, sizes)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, cuts) of runs of texts of about `limit` bytes; nulls are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hashed_words(texts: pa.Array, table: np.ndarray = SPACED) -> Iterator[Words]:
    """64-bit hashes of every word of every text, in slices of bounded size.

    Words are maximal runs of bytes that `table` keeps. Equal words have equal
    hashes in every process. Null and empty texts have no words.
    """
    for first, data, cuts in text_slices(texts):
        yield _hashed(first, data, cuts, table)
