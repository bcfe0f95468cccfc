"""Pack tokenized documents into fixed-size training sequences.

Lengths are at most the capacity, so their histogram is small whatever the
number of documents. The plan is made on that histogram: first the dominance
reduction of Martello and Toth fixes sets of lengths that no other choice can
beat, then best-fit decreasing packs the rest. Documents take their places in
the plan by their rank among documents of equal length.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from errorlens.llm.stages import stored

CAPACITY = 4096
END_ID = 1
#: Each length's documents are ranked in so many groups, as one length may hold most of them.
RANK_GROUPS = 64
#: Entries that a worker remembers; rarer words are tokenized again.
REMEMBERED = 600_000

# Latin letters followed by marks: the tokenizer splits such a word only between the two.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!\"#$%&()*+,./:;<=>?@|~_-]*)")


class _Words(dict):
    """Token ids, as little-endian bytes, of words between spaces; filled as words come."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.runs: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _run(self, text: str) -> bytes:
        ids = self.runs.get(text)
        if ids is None:
            if text.isascii() and text.isalpha():
                ids = array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()
            else:
                ids = self._encode(text)
            if len(self.runs) < REMEMBERED:
                self.runs[text] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain:
            letters, marks = plain.groups()
            ids = (self._run(letters.lower()) if letters else b"") + (self._run(marks) if marks else b"")
        else:
            ids = self._encode(word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a whole text. No token spans a space or line feed."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[str, _Words] = {}


def _encoder(path: str) -> _Words:
    if path not in _encoders:
        _encoders[path] = _Words(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every text whole and cut those beyond the capacity.

    Returns key, piece (from 0), start (ids of the document before the piece),
    length and ids (little-endian unsigned 32-bit). end_id closes each document,
    so a null or empty text is one piece of one id. Repeated rows each get
    their pieces. tokenizer_file is read on the executors.
    """
    kind = docs.schema[key].dataType.simpleString()
    closing = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows, numbers, ids = [], [], []
                for row, value in enumerate(part.column(1).to_pylist()):
                    whole = (words.ids(value) if value else b"") + closing
                    for number, begin in enumerate(range(0, len(whole), step)):
                        rows.append(row)
                        numbers.append(number)
                        ids.append(whole[begin : begin + step])
                numbers_ = np.array(numbers, np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers_),
                    pa.array(numbers_.astype(np.int64) * capacity),
                    pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                ], ["key", "piece", "start", "length", "ids"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("key", key))


class Places(NamedTuple):
    """Where `count` pieces of one length go, in order of their rank from `rank` on.

    Each sequence from `sequence` on takes `each` of them, side by side from `offset`.
    """

    length: int
    rank: int
    count: int
    sequence: int
    each: int
    offset: int


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.ranks = self.left * 0
        self.places: list[Places] = []
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first, count

    def put(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.places.append(Places(length, int(self.ranks[length]), count, sequence, each, offset))
        self.ranks[length] += count
        self.left[length] -= count

    def fix(self, first: int, second: int | None) -> None:
        """Give as many sequences as possible the two lengths (or the first alone)."""
        if second is None:
            n = int(self.left[first])
            self.put(first, n, self.sequences, 1, 0)
        elif first == second:
            n = int(self.left[first]) // 2
            self.put(first, 2 * n, self.sequences, 2, 0)
        else:
            n = int(min(self.left[first], self.left[second]))
            self.put(first, n, self.sequences, 1, 0)
            self.put(second, n, self.sequences, 1, first)
        self.sequences += n

    def smallest_two(self, besides: int) -> tuple[int, int]:
        """The two smallest lengths left besides one piece of the given length."""
        found = []
        for length in np.flatnonzero(self.left)[:3]:
            found += [int(length)] * min(2, int(self.left[length]) - (length == besides))
        found += [self.capacity + 1] * 2
        return found[0], found[1]

    def reduce(self) -> None:
        """Fix every set of one or two lengths that dominates all sets with its first length.

        A length that fits with no other is alone. Its largest partner dominates if the
        two fill a sequence, or if no two others would fit in the partner's stead.
        """
        changed = True
        while changed:
            changed = False
            for length in np.flatnonzero(self.left)[::-1]:
                length = int(length)
                while self.left[length]:
                    room = self.capacity - length
                    least, next_least = self.smallest_two(length)
                    if least > room:
                        self.fix(length, None)
                        changed = True
                        break
                    fitting = np.flatnonzero(self.left[: room + 1])
                    if self.left[length] == 1:
                        fitting = fitting[fitting != length]
                    partner = int(fitting[-1])
                    if partner != room and least + next_least <= room:
                        break
                    self.fix(length, partner)
                    changed = True

    def best_fit(self) -> None:
        """Place the rest, longest first, each piece where the least room stays."""
        for length in np.flatnonzero(self.left)[::-1]:
            length = int(length)
            while left := int(self.left[length]):
                rooms = [room for room, groups in self.open.items() if room >= length and groups]
                if rooms:
                    room = min(rooms)
                    first, n = self.open[room].pop()
                else:
                    room, first = self.capacity, self.sequences
                    n = -(-left // (room // length))
                    self.sequences += n
                each = min(left, room // length)
                used = min(n, left // each)
                self.put(length, used * each, first, each, self.capacity - room)
                self.open[room - each * length].append((first, used))
                if used < n:
                    self.open[room].append((first + used, n - used))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[Places], int]:
    """Pack counts[length] pieces of each length (1 to capacity); the places and how many sequences."""
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan.places, plan.sequences


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY,
                 order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add sequence_id and offset to pieces that have a `length` of 1 to capacity.

    Pieces of a sequence lie side by side from offset 0. Only the histogram of
    lengths, of at most `capacity` rows, reaches the Spark driver. `pieces` is
    read twice, so pass a stored table. An empty table gives an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, _ = plan_sequences(counts, capacity)
    table = np.array(sorted(places), np.int64).reshape(-1, 6)

    kept = F.struct(*pieces.columns)
    rows = pieces.select(kept.alias("row"), "length",
                         F.pmod(F.xxhash64(*order), F.lit(RANK_GROUPS)).cast("int").alias("group"))
    within = Window.partitionBy("length", "group").orderBy(*[f"row.{c}" for c in order])
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("length", "group").count()
               .select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    ranked = (rows.withColumn("nth", F.row_number().over(within)).join(offsets, ["length", "group"])
              .select("row", "length", (F.col("nth") - 1 + F.col("earlier")).alias("rank")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wide = np.int64(1) << 48
        at = np.searchsorted(table[:, 0] * wide + table[:, 1],
                             length.to_numpy() * wide + rank.to_numpy(), "right") - 1
        found = table[at]
        nth = rank.to_numpy() - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 3] + nth // found[:, 4],
                             "offset": found[:, 5] + nth % found[:, 4] * found[:, 0]})

    return ranked.select("row.*", place("length", "rank").alias("place")).select(
        *pieces.columns, "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_table(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer)


def pack_table(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset of each piece."""
    pieces = token_pieces(docs, tokenizer_file).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place_pieces(stored(pieces, "token-pieces"))
