"""Rank all documents for each of many items by the terms they share.

The documents are dealt in blocks. Each block's postings are a grid of terms and
documents, stored as one row for each term. For the terms that items ask for, a
block's grid becomes a K2-treap: a quadtree that keeps only cells with postings,
each with the greatest impact inside it. An item follows the rows of all its terms
at once, from the whole block down to single documents, always where the sum of the
greatest impacts is highest, and stops when no range of documents can reach its list.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from errorlens.llm.stages import buckets_for, small_side, stored, whole_groups
from errorlens.llm.words import ALNUM, hashed_words

BEST = 50
#: A block is closed at so many words or documents. A longer text is a block of its own.
BLOCK_WORDS = 4_000_000
BLOCK_DOCS = 1 << 16
#: Items that are searched for together in one task.
ITEMS_AT_ONCE = 2000
#: Ranges of documents that one step of a search opens together.
RANGES_AT_ONCE = 256

#: Stands for a null key inside the blocks.
NO_KEY = np.iinfo(np.int64).min
#: How many filled quadrants lie before a quadrant, for each mask of four.
_BEFORE = np.array([[bin(mask & ((1 << q) - 1)).count("1") for q in range(4)] for mask in range(16)])

INDEX = "block long, term long, docs long, words long, places binary, counts binary"


# --------------------------------------------------------------------------- the index

def _binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of each run of values; the runs begin at `starts`."""
    offsets = np.append(starts, len(values)).astype(np.int32) * values.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, *map(pa.py_buffer, (offsets, values))])


def _block_rows(block: int, keys: list, lengths: list, hashes: list) -> pa.RecordBatch:
    """A row for the block's documents (keys and lengths), then one for each term (places and counts)."""
    keys, lengths, hashes = (np.concatenate(x) for x in (keys, lengths, hashes))
    terms, term = np.unique(hashes, return_inverse=True)
    posting = term * BLOCK_DOCS + np.repeat(np.arange(len(keys)), lengths)
    posting, counts = np.unique(posting, return_counts=True)
    starts = np.searchsorted(posting, np.arange(len(terms)) * BLOCK_DOCS)
    n = len(terms) + 1
    own = [pa.array([keys.tobytes()], pa.binary()), pa.array([lengths.astype(np.int64).tobytes()], pa.binary())]
    places = _binaries((posting % BLOCK_DOCS).astype(np.uint16), starts)
    sizes = np.diff(np.append(starts, len(posting)))
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n, block)), pa.array([None, *terms.view(np.int64).tolist()], pa.int64()),
        pa.array(np.append(np.count_nonzero(lengths), sizes)), pa.array(np.append(lengths.sum(), np.zeros(n - 1, np.int64))),
        pa.concat_arrays([own[0], places]), pa.concat_arrays([own[1], _binaries(counts.astype(np.uint32), starts)])],
        ["block", "term", "docs", "words", "places", "counts"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, docs, words = TaskContext.get().partitionId() << 32, 0, 0
    keys, lengths, hashes = [], [], []
    for batch in batches:
        own = batch["key"].fill_null(int(NO_KEY)).to_numpy()
        for part in hashed_words(batch["text"], ALNUM):
            n = len(part.bounds) - 1
            if docs and (words + len(part.hashes) > BLOCK_WORDS or docs + n > BLOCK_DOCS):
                yield _block_rows(block, keys, lengths, hashes)
                block, docs, words, keys, lengths, hashes = block + 1, 0, 0, [], [], []
            keys.append(own[part.first : part.first + n])
            lengths.append(np.diff(part.bounds))
            hashes.append(part.hashes)
            docs, words = docs + n, words + len(part.hashes)
    if docs:
        yield _block_rows(block, keys, lengths, hashes)


def term_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored postings of every term of every text, in blocks of documents."""
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    return stored(rows.mapInArrow(_blocks, INDEX), "term-index")


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = batch["key"].fill_null(int(NO_KEY)).to_numpy()
        for part in hashed_words(batch["text"], ALNUM):
            keys = np.repeat(own[part.first : part.first + len(part.bounds) - 1], np.diff(part.bounds))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part.hashes.view(np.int64))], ["item", "term"])


# --------------------------------------------------------------------------- the search

class Level(NamedTuple):
    """The filled cells of one size, and a last empty one, which the number -1 finds."""

    best: np.ndarray  # the greatest impact inside
    mask: np.ndarray  # which quadrants have cells
    first: np.ndarray  # the first of them, in the next finer level


def _spread(values: np.ndarray) -> np.ndarray:
    """The bits of values, each followed by a zero bit."""
    x = values.astype(np.uint64)
    for shift, kept in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(kept)
    return x


def treap(rows: np.ndarray, places: np.ndarray, impacts: np.ndarray) -> list[Level]:
    """The levels of a grid's K2-treap, from single postings up to the cell that holds them all."""
    codes = (_spread(rows) << np.uint64(1)) | _spread(places)
    order = np.argsort(codes)
    codes, best = codes[order], impacts[order]
    none = np.zeros(len(codes) + 1, np.uint8)
    levels = [Level(np.append(best, 0), none, none)]
    while codes[-1]:
        quadrant = np.left_shift(1, (codes & np.uint64(3)).astype(np.uint8)).astype(np.uint8)
        codes = codes >> np.uint64(2)
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        best = np.maximum.reduceat(best, first)
        levels.append(Level(np.append(best, 0), np.append(np.bitwise_or.reduceat(quadrant, first), 0), np.append(first, 0)))
        codes = codes[first]
    return levels


def search(levels: list[Level], rows: np.ndarray, weights: np.ndarray, keys: np.ndarray, found: tuple, most: int) -> tuple:
    """The `most` best (scores, keys) of an item among those found before and the documents of a block.

    `rows` are the grid's rows of the item's terms. Equal scores are in order of keys.
    """
    scores, owners = found
    top = len(levels) - 1
    heap = [(-np.inf, 0, top, np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64), np.full(1, np.inf))]
    opened = 0
    while heap:
        _, _, level, ranges, cells, bounds = heapq.heappop(heap)
        least = scores[most - 1] if len(scores) >= most else 1
        able = bounds >= least
        if not able.any():
            break  # no other range has a higher bound
        ranges, cells = ranges[able], cells[able]
        if level:
            here, level = levels[level], level - 1
            mask, first = here.mask[cells], here.first[cells]
            inside = []
            for half in (0, 1):
                quadrant = 2 * (rows >> level & 1) + half
                inside.append(np.where(mask >> quadrant & 1, first + _BEFORE[mask, quadrant], -1))
            ranges, cells = np.concatenate([2 * ranges, 2 * ranges + 1]), np.concatenate(inside)
            bounds = levels[level].best[cells] @ weights
        else:
            bounds = levels[0].best[cells] @ weights
        able = np.flatnonzero(bounds >= least)
        if not level:
            scores, owners = np.append(scores, bounds[able]), np.append(owners, keys[ranges[able]])
            order = np.lexsort((owners, -scores))[:most]
            scores, owners = scores[order], owners[order]
            continue
        able = able[np.argsort(-bounds[able], kind="stable")]
        for at in range(0, len(able), RANGES_AT_ONCE):
            own, opened = able[at : at + RANGES_AT_ONCE], opened + 1
            heapq.heappush(heap, (-int(bounds[own[0]]), opened, level, ranges[own], cells[own], bounds[own]))
    return scores, owners


def _searched(n_docs: int, n_words: int, most: int):
    """Search the blocks of a task for all items that ask for their terms."""

    def grid(rows: pa.Table) -> tuple[list[Level], np.ndarray]:
        keys, lengths = (np.frombuffer(rows[c][0].as_py(), np.int64) for c in ("places", "counts"))
        places = [np.frombuffer(x, np.uint16) for x in rows["places"].to_pylist()[1:]]
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()[1:]), np.uint32).astype(np.int64)
        at = np.concatenate(places)
        long = 50 + 50 * lengths[at] * n_docs // n_words
        impacts = 1_000_000_000 * counts // (1000 * counts + 20 * long)
        return treap(np.repeat(np.arange(len(places)), [len(x) for x in places]), at, impacts), keys

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        for table in whole_groups(batches, "task", 1):
            task = table["task"].to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, task[1:] != task[:-1])), len(task))
            for begin, end in zip(cuts, cuts[1:]):
                rows = table.slice(begin, end - begin)
                if len(rows) == 1:
                    continue  # no item asks for a term of this block
                levels, keys = grid(rows)
                items = rows["items"].slice(1).combine_chunks()
                asked, row = items.flatten().to_numpy(), np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())
                weights = rows["weight"].to_numpy()[1:].astype(np.int64)
                order = np.argsort(asked, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(asked[order])) + 1):
                    item = int(asked[own[0]])
                    best[item] = search(levels, row[own], weights[row[own]], keys, best.get(item, none), most)
        for item, (scores, owners) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(scores), item)), pa.array(owners), pa.array(scores)], ["item", "key", "score"])

    return searched


def ranked_search(index: DataFrame, items: DataFrame, most: int = BEST, key: str = "item_id",
                  text: str = "text", found: str = "doc_id") -> DataFrame:
    """key, rank, `found` (the document) and score: the `most` best documents of each item.

    `index` comes from `term_index`. Terms are runs of letters and digits, where every
    character beyond ASCII counts as a letter and only A-Z are lower-cased. A term
    weighs more the fewer documents hold it; its occurrences count less and less, and
    less in long documents. Only scores above 0 count, and equal ones are ranked by the
    document's key, null first. Keys are longs. Rows of items with the same key are one
    item with the terms of all, and so are those without a key. Documents that repeat a
    key are ranked one by one. Null and empty texts have no terms: such items get no
    rows, and neither does an empty table.
    """
    spark = index.sparkSession
    n_docs, n_words = index.filter("term is null").agg(F.sum("docs"), F.sum("words")).first()
    rows = items.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    terms = stored(rows.mapInArrow(_item_terms, "item long, term long").distinct(), "item-terms")
    n_terms, n_items = terms.agg(F.count(F.lit(1)), F.count_distinct("item")).first()
    groups = buckets_for(n_items, ITEMS_AT_ONCE)
    postings = index.filter("term is not null")
    holders = postings.join(small_side(terms.select("term").distinct(), n_terms, 16), "term", "left_semi").groupBy(
        "term").agg(F.sum("docs").alias("docs"))
    rarity = F.log(F.lit(2.0 * (n_docs or 0) + 2) / (2 * F.col("docs") + 1))
    asked = stored(
        terms.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(groups)).cast("int"))
        .groupBy("group", "term").agg(F.collect_list("item").alias("items"))
        .join(holders.select("term", F.floor(1000 * rarity).cast("long").alias("weight")), "term"), "asked-terms")
    every = index.filter("term is null").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    grids = (postings.join(small_side(asked, n_terms, 48), "term")
             .unionByName(every, allowMissingColumns=True)
             .withColumn("task", F.xxhash64("group", "block"))
             .select("task", "term", "places", "counts", "items", "weight"))
    best = (grids.repartition("task")
            .sortWithinPartitions("task", F.col("term").isNotNull(), F.desc("weight"), "term")
            .mapInArrow(_searched(n_docs or 0, n_words or 1, most), "item long, key long, score long"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    named = lambda c: F.when(F.col(c) != int(NO_KEY), F.col(c))
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
            .select(named("item").alias(key), "rank", named("key").alias(found), "score"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    index = term_index(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return ranked_search(index, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
