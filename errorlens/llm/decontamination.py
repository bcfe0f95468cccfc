"""Find benchmark texts inside training texts with suffix arrays.

Each run of training texts is a shard with a suffix array over its words. All
windows of the benchmark are looked up there by binary search, which gives every
place where one occurs; each first place is followed as far as the texts agree.
Words that the benchmark lacks cannot be in a match, so only stretches of known
words that are long enough get into a shard's array.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens.llm.stages import buckets_for
from errorlens.llm.words import ALNUM, hashed_words

WINDOW = 10
#: Benchmark texts searched for at once; a larger benchmark is searched for block by block.
BLOCK_BYTES = 16 << 20

SPAN = "array<struct<first:int,last:int>>"
FOUND = f"struct<n_words:int,spans:{SPAN},items:array<string>,longest:int,longest_at:int,longest_item:string>"
_ARROW = pa.struct([
    ("n_words", pa.int32()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ("items", pa.list_(pa.string())), ("longest", pa.int32()), ("longest_at", pa.int32()),
    ("longest_item", pa.string())])


class Benchmark(NamedTuple):
    """Benchmark words as numbers (0 ends an item), and the distinct windows to look for."""

    vocabulary: np.ndarray  # sorted word hashes; word i has number i + 1
    words: np.ndarray
    starts: np.ndarray  # of each window, in words
    sizes: np.ndarray
    owners: list[list[str]]  # ids of the items with that window


def benchmark_windows(items: list[tuple[str | None, str | None]], size: int = WINDOW) -> Benchmark:
    """All windows of `size` words of the items; an item of fewer words is one window."""
    hashes = []
    for part in hashed_words(pa.array([text for _, text in items], pa.string()), ALNUM):
        hashes += [part.hashes[a:b] for a, b in zip(part.bounds, part.bounds[1:])]
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
    numbered = [np.searchsorted(vocabulary, h) + 1 for h in hashes]
    words = np.concatenate([np.zeros(1, np.int64), *[np.append(n, 0) for n in numbered]])
    owners: dict[bytes, tuple[int, int, set[str]]] = {}
    at = 1
    for (name, _), own in zip(items, numbered):
        width = min(size, len(own))
        for i in range(len(own) - width + 1 if width else 0):
            found = owners.setdefault(own[i : i + width].tobytes(), (at + i, width, set()))
            if name is not None:
                found[2].add(name)
        at += len(own) + 1
    return Benchmark(vocabulary, words, np.array([s for s, _, _ in owners.values()], np.int64),
                     np.array([w for _, w, _ in owners.values()], np.int64), [sorted(o) for _, _, o in owners.values()])


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of words in order of their first `depth` words or more (prefix doubling)."""
    rank, step = words.astype(np.int64), 1
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        fresh = np.empty(len(rank), np.int64)
        fresh[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if step >= depth or fresh[order[-1]] == len(rank) - 1:
            return order
        behind = np.zeros(len(rank), np.int64)
        behind[:-step] = fresh[step:] + 1
        rank, step = fresh * (len(rank) + 1) + behind, 2 * step


def _search(words: np.ndarray, order: np.ndarray, bench: Benchmark, after: bool) -> np.ndarray:
    """For each window, how many suffixes come before it, or before and with it."""
    low = np.zeros(len(bench.starts), np.int64)
    high = np.full(len(bench.starts), len(order), np.int64)
    deep = int(bench.sizes.max())
    padded = np.concatenate([words, np.full(deep, -1, np.int64)])
    column = np.arange(deep)
    wanted = np.concatenate([bench.words, np.zeros(deep, np.int64)])[bench.starts[:, None] + column]
    counts = column < bench.sizes[:, None]
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        there = padded[order[middle][:, None] + column]
        differ = (there != wanted[open_]) & counts[open_]
        first = differ.argmax(1)
        row = np.arange(len(open_))
        below = np.where(differ.any(1), there[row, first] < wanted[open_][row, first], after)
        low[open_] = np.where(below, middle + 1, low[open_])
        high[open_] = np.where(below, high[open_], middle)
    return low


def _matches(words: np.ndarray, bench: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Places in words where windows occur, in order, and which window."""
    order = suffix_array(words, int(bench.sizes.max()))
    first, last = _search(words, order, bench, False), _search(words, order, bench, True)
    counts = last - first
    window = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = order[np.repeat(first, counts) + nth]
    by_place = np.argsort(places, kind="stable")
    return places[by_place], window[by_place]


def _follow(words: np.ndarray, places: np.ndarray, window: np.ndarray, bench: Benchmark) -> np.ndarray:
    """How many words agree from each place on with the benchmark text of its window."""
    length = bench.sizes[window].copy()
    going = np.arange(len(places))
    while going.size:
        here = places[going] + length[going]
        there = bench.starts[window[going]] + length[going]
        same = here < len(words)
        same[same] = (words[here[same]] == bench.words[there[same]]) & (words[here[same]] > 0)
        going = going[same]
        length[going] += 1
    return length


def search_texts(texts: pa.Array, bench: Benchmark) -> pa.Array:
    """The matches of every text; null and empty texts have none."""
    out = []
    least = int(bench.sizes.min()) if len(bench.sizes) else 0
    for part in hashed_words(texts, ALNUM):
        n = np.diff(part.bounds)
        found = [{"n_words": int(x), "spans": [], "items": [], "longest": 0, "longest_at": None, "longest_item": None}
                 for x in n]
        out += found
        if not least or not len(part.hashes):
            continue
        at = np.minimum(np.searchsorted(bench.vocabulary, part.hashes), len(bench.vocabulary) - 1)
        known = np.where(bench.vocabulary[at] == part.hashes, at + 1, 0)
        breaks = np.zeros(len(known) + 1, bool)
        breaks[part.bounds] = True
        begins = np.flatnonzero((known > 0) & (breaks[:-1] | np.append(True, known[:-1] == 0)))
        ends = np.flatnonzero((known > 0) & (breaks[1:] | np.append(known[1:] == 0, True))) + 1
        long = ends - begins >= least
        begins, sizes = begins[long], (ends - begins)[long]
        if not len(begins):
            continue
        # Each stretch of known words, and a 0 after it.
        spot = np.arange(int(sizes.sum()) + len(sizes)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
        origin = np.repeat(begins, sizes + 1) + spot
        words = np.where(spot < np.repeat(sizes, sizes + 1), known[np.minimum(origin, len(known) - 1)], 0)
        places, window = _matches(words, bench)
        if not len(places):
            continue
        here = origin[places]
        text = np.searchsorted(part.bounds, here, "right") - 1
        follows = (places[1:] == places[:-1] + 1) & (text[1:] == text[:-1])
        heads = np.flatnonzero(np.append(True, ~follows))
        lengths = np.zeros(len(places), np.int64)
        lengths[heads] = _follow(words, places[heads], window[heads], bench)
        cuts = np.append(np.flatnonzero(np.append(True, text[1:] != text[:-1])), len(text))
        for a, b in zip(cuts, cuts[1:]):
            row, base = found[text[a]], int(part.bounds[text[a]])
            starts = here[a:b] - base
            reach = np.maximum.accumulate(starts + bench.sizes[window[a:b]])
            gaps = np.flatnonzero(starts[1:] > reach[:-1]) + 1
            row["spans"] = [{"first": int(f), "last": int(r) - 1}
                            for f, r in zip(starts[np.append(0, gaps)], reach[np.append(gaps, b - a) - 1])]
            seen = np.unique(window[a:b])
            row["items"] = sorted(set().union(*[bench.owners[w] for w in seen]))
            top = a + int(lengths[a:b].argmax())
            row["longest"], row["longest_at"] = int(lengths[top]), int(here[top]) - base
            row["longest_item"] = next(iter(bench.owners[window[top]]), None)
    return pa.array(out, _ARROW)


def _merged(found: list[dict]) -> dict:
    """One text's matches with several blocks of the benchmark."""
    best, spans = max(found, key=lambda f: f["longest"]), []
    for span in sorted((s for f in found for s in f["spans"]), key=lambda s: (s["first"], s["last"])):
        if spans and span["first"] <= spans[-1]["last"] + 1:
            spans[-1] = {"first": spans[-1]["first"], "last": max(spans[-1]["last"], span["last"])}
        else:
            spans.append(dict(span))
    return best | {"spans": spans, "items": sorted({i for f in found for i in f["items"]})}


def _searcher(bench: Benchmark):
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return search_texts(texts, bench)

    return search


def benchmark_matches(text: Column, benchmark: DataFrame, item: str = "item_id", words: str = "text",
                      size: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> Column:
    """A column with what each text shares with the benchmark.

    It has n_words, spans (first and last word of each covered stretch), items
    (ids as strings, sorted), and the longest match with its first word and an
    item. Items without words are never found; items without id count for the
    spans only. The benchmark goes to the executors in blocks of block_bytes.
    """
    rows = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), F.col(f"`{words}`").alias("words"))
    total = rows.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = buckets_for(total, block_bytes)
    found = []
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        bench = benchmark_windows([(r["item"], r["words"]) for r in part.collect()], size)
        found.append(_searcher(bench)(text))
    if len(found) == 1:
        return found[0]

    @F.arrow_udf(FOUND)
    def merge(parts: pa.Array) -> pa.Array:
        return pa.array([_merged(p) for p in parts.to_pylist()], _ARROW)

    return merge(F.array(*found))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of docs that share no window with the benchmark, all columns as they were."""
    return docs.filter(F.size(benchmark_matches(F.col(f"`{text}`"), benchmark).spans) == 0)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark windows, and a digest of the items found."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = benchmark_matches(F.col("text"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", F.col("found.n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), "found.longest", "found.longest_at", "found.longest_item")
