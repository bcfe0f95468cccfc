"""Count short runs of letters over all texts, to tell usual words from random codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errorlens.llm.words import EXACT, Words, hashed_words

ORDER = 4
BITS = 6

#: Symbol of each byte: 0 for white space, then a-z, A-Z, digits, the symbols above,
#: other marks, and eight classes of the bytes of letters beyond ASCII.
_LETTERS = np.full(256, 55, np.uint8)
_LETTERS[97:123] = np.arange(1, 27)
_LETTERS[65:91] = np.arange(27, 53)
_LETTERS[48:58] = 53
_LETTERS[[ord(c) for c in "#*$%&|<>"]] = 54
_LETTERS[128:] = 56 + np.arange(128) % 8
_LETTERS[EXACT == 0] = 0


def _grams(words: Words, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letter n-grams of the picked words, one for each byte and the end; and where each word's begin."""
    sizes = words.sizes[picked]
    wide = sizes + ORDER  # empty letters before and one after
    ends = np.cumsum(wide)
    begins = ends - wide
    letters = np.zeros(int(wide.sum()), np.uint32)
    place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    letters[np.repeat(begins + ORDER - 1, sizes) + place] = _LETTERS[
        words.data[np.repeat(words.starts[picked], sizes) + place]]
    codes = np.zeros(len(letters), np.uint32)
    for back in range(ORDER):
        codes[back:] |= letters[: len(letters) - back] << np.uint32(BITS * back)
    real = np.ones(len(letters), bool)
    real[(begins[:, None] + np.arange(ORDER - 1)).ravel()] = False
    return codes[real], np.cumsum(sizes + 1) - sizes - 1


def letter_grams(word: str) -> np.ndarray:
    """The letter n-grams of one word, as count_letters counts them."""
    words = next(hashed_words(pa.array([word]), EXACT))
    return _grams(words, np.arange(len(words.hashes)))[0].astype(np.int64)


def count_letters(docs: DataFrame) -> DataFrame:
    """gram and n: how often each letter n-gram occurs in the column text; at most 64**4 rows."""

    def total(parts: list[np.ndarray]) -> np.ndarray:
        both = np.concatenate(parts, 1)
        grams, at = np.unique(both[0], return_inverse=True)
        return np.stack([grams, np.bincount(at, both[1]).astype(np.int64)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for words in hashed_words(batch["text"], EXACT):
                _, picked, n = np.unique(words.hashes, return_index=True, return_counts=True)
                codes, _ = _grams(words, picked)
                held.append(total([np.stack([codes.astype(np.int64), np.repeat(n, words.sizes[picked] + 1)])]))
                if len(held) > 8:
                    held = [total(held)]
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, total(held))], ["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
