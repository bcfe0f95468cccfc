"""Judge documents by plain word statistics and by the perplexity of a language model.

The model is an interpolated Kneser-Ney model with modified discounts over pairs of
words, counted in Spark over all documents. Every word and every pair counts as itself:

* usual words, those that make up at least one in VOCABULARY_SHARE bytes of text, have
  short numbers. However much text there is, natural language has some hundred thousand
  of them, so every task gets them all. All other words go by their hashes.
* frequent pairs of usual words are chosen by the same share and bounded alike; every
  task gets these too.
* everything else lies in slices: pairs of usual words are dealt out in turn, and other
  words go by their hashes, with all pairs that they are part of. The documents' pairs
  are sent to their slices. No slice gets many copies of one pair or of one word, since
  those that common are known to every task.

Documents whose perplexity lies far outside what is usual in their language, above or
below, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens.llm.stages import buckets_for, small_side, stored, without
from errorlens.llm.words import EXACT, Words, hashed_words, mix

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated three-word windows
#: A band ends so many interquartile ranges above the upper quartile of log-perplexity,
FENCE = 2.0
#: and begins at this share of the median. Only a text that repeats itself is so easy to
#: predict; copies of a document aren't, and it is not for a quality rule to drop them all.
LEAST_SHARE = 0.25
SYMBOLS = "#*$%&|<>"
#: Words and pairs that occur at least once in so many bytes of text are known to every task.
VOCABULARY_SHARE = 1 << 26
#: Bytes of text whose pairs share a slice of the model.
SLICE_TEXT = 64 << 20
#: Texts are scored in so many rounds at most, one for each ROUND_SLICES slices: what is sent lies on disk until its
#: round is over, and the more slices there are, the more answers a text gets.
ROUNDS = 4
ROUND_SLICES = 8
#: Pairs that a task gathers before it sends them on.
HELD_PAIRS = 3 << 19
#: Values that are sorted at once.
SORTED = 1 << 18

START = 0  # the place before a text; usual words are numbered from 1, others are negative hashes
_BITS = 32

_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_BEGINS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


class Vocabulary(NamedTuple):
    """The usual words. Common ones have low numbers, since those compress well."""

    hashes: np.ndarray  # sorted
    numbers: np.ndarray


class Model(NamedTuple):
    """What every task knows of the language model. totals, backoffs and chances go by word number."""

    words: Vocabulary
    pairs: np.ndarray  # sorted frequent pairs
    counts: np.ndarray
    discounts: np.ndarray  # for pairs seen 0, 1, 2 and more times
    totals: np.ndarray  # pairs that begin with the word
    backoffs: np.ndarray  # weight of the shorter model after the word
    chances: np.ndarray  # probability of the word in the shorter model
    short_discounts: np.ndarray  # for words that follow 0, 1, 2 and more different words
    spare: float  # what the shorter model gives to each word
    kinds: int  # how many different pairs there are


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def word_pairs(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the word before it in its text (or START) and itself."""
    hashes = words.hashes.view(np.int64)
    at, known = _find(vocabulary.hashes, hashes)
    second = hashes | np.int64(-(1 << 63))
    second[known] = vocabulary.numbers[at[known]]
    first = np.roll(second, 1)
    first[words.bounds[:-1][np.diff(words.bounds) > 0]] = START
    return first, second


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each pair of words."""
    return (mix(first.view(np.uint64)) + second.view(np.uint64)).view(np.int64)


def _shorter(before: np.ndarray, discounts: np.ndarray, spare: float, kinds: int) -> np.ndarray:
    """Probability of words that follow so many different words, whatever the word before."""
    return (before - discounts[np.minimum(before, 3)] + spare) / max(kinds, 1)


def _packed(values: np.ndarray) -> bytes:
    """Integers byte by byte, all lowest bytes first, since small ones compress well so."""
    return zstandard.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _steps(values: np.ndarray) -> bytes:
    """Sorted integers, packed by their differences."""
    return _packed(np.diff(values, prepend=0))


def _from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data))


def _all(parts: list[bytes], read=_unpacked) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(read, parts)])


def _summed(keys: np.ndarray, amounts: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, the sum of each one's amounts, and its value in the other columns.

    Ranges of keys are sorted one by one, which takes little memory besides the columns.
    """
    edges = np.unique(np.sort(keys[::64])[SORTED // 64 :: SORTED // 64])
    parts = []
    for i in range(len(edges) + 1):
        inside = keys >= edges[i - 1] if i else np.ones(len(keys), bool)
        if i < len(edges):
            inside &= keys < edges[i]
        at = np.flatnonzero(inside)
        at = at[np.argsort(keys[at])]
        own = keys[at]
        begins = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
        if len(begins):
            parts.append((own[begins], np.add.reduceat(amounts[at], begins), *[o[at[begins]] for o in others]))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (keys, amounts, *others)


def _slice_of(values: np.ndarray, slices: int) -> np.ndarray:
    return (mix(values.view(np.uint64)) % np.uint64(slices)).astype(np.int64)


def _dealt(pairs: np.ndarray, slices: int, usual: int) -> tuple[np.ndarray, np.ndarray]:
    """The slice of each pair of usual words, and the pair's number among all that the slice may have.

    The pairs that begin with a word are dealt out to the slices in turn. So numbers have
    no gaps, and take fewer bytes than the pairs; they have the same order.
    """
    first, second = pairs >> _BITS, pairs & ((1 << _BITS) - 1)
    return (_slice_of(first, slices) + second) % slices, first * (usual // slices + 1) + second // slices


def _pairs_of(numbers: np.ndarray, own: int, slices: int, usual: int) -> np.ndarray:
    """The pairs that have these numbers in the slice `own`."""
    first, turn = np.divmod(numbers, usual // slices + 1)
    return first << _BITS | turn * slices + (own - _slice_of(first, slices)) % slices


def _by_slice(where: np.ndarray, slices: int) -> list[np.ndarray]:
    """The places of each slice's values, in their order."""
    return np.split(np.argsort(where, kind="stable"), np.cumsum(np.bincount(where, minlength=slices))[:-1])


def usual_words(texts: DataFrame, least: int, slices: int) -> DataFrame:
    """word (a hash) and n, its number, for words that occur at least so often in the column text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            words, n = _summed(*map(np.concatenate, zip(*held)))
            rows = [(s, _steps(words[at]), _packed(n[at])) for s, at in enumerate(_by_slice(_slice_of(words, slices), slices)) if len(at)]
            return pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["slice", "words", "n"])

        held, size = [], 0
        for batch in batches:
            for words in hashed_words(batch["text"], EXACT):
                if len(words.hashes):
                    held.append(np.unique(words.hashes.view(np.int64), return_counts=True))
                    size += len(held[-1][0])
                if size > HELD_PAIRS:
                    held = [_summed(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
                if 2 * size > HELD_PAIRS and len(held) == 1:  # still many, each different
                    yield sent()
                    held, size = [], 0
        if held:
            yield sent()

    def merge(rows: pa.Table) -> pa.Table:
        words, n = _summed(_all(rows["words"].to_pylist(), _from_steps), _all(rows["n"].to_pylist()))
        return pa.table({"word": words[n >= least], "n": n[n >= least]})

    return texts.select("text").mapInArrow(count, "slice long, words binary, n binary").groupBy("slice").applyInArrow(
        merge, "word long, n long")


_COLUMNS = ("pairs", "counts", "first", "second", "times")
_TABLE = "slice long, " + ", ".join(f"{c} binary" for c in _COLUMNS)
_OF_WORD = ("once", "twice", "more", "total", "before")


def _word_figures(words: np.ndarray, begins: np.ndarray, ends: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
    """For each word, how many different pairs begin with it that were seen once, twice and more
    often, their total, and how many different words come before it. begins and ends place each
    pair's words in words."""
    total = lambda where, amounts=None: np.bincount(where, amounts, len(words)).astype(np.int64)
    return {"word": words, "once": total(begins[n == 1]), "twice": total(begins[n == 2]),
            "more": total(begins[n > 2]), "total": total(begins, n), "before": total(ends)}


def count_pairs(texts: DataFrame, vocabulary: Vocabulary, slices: int, frequent: int) -> DataFrame:
    """The slices of the model, with figures to add up over all of them.

    pairs and counts are packed arrays of the pairs of usual words (by their numbers,
    see _dealt) seen from 2 to frequent - 1 times; common lists those seen more often. first, second and times
    are the pairs with other words seen twice or more, and rare has the figures of
    those words (see _word_figures). words has the slice's share of the figures of usual
    words. seen counts the pairs seen one to four times and more often, and follow
    the other words that come after one to four different words and more.

    Where neither word of a pair is usual, the slice of the first gets a row from that
    of the second, whose times say how many different words the second follows.
    """

    n_usual = len(vocabulary.hashes)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            pairs, n = _summed(*map(np.concatenate, zip(*usual)))
            _, times, first, second = _summed(*map(np.concatenate, zip(*others)))
            order = np.argsort(first, kind="stable")
            first, second, times = first[order], second[order], times[order]
            begin = np.where(first < 0, _slice_of(first, slices), -1)
            end = np.where(second < 0, _slice_of(second, slices), -1)
            where, numbers = _dealt(pairs, slices, n_usual)
            rows = []
            for s, at in enumerate(_by_slice(where, slices)):
                own = np.flatnonzero((begin == s) | (end == s))
                if len(at) or len(own):
                    rows.append((s, _steps(numbers[at]), _packed(n[at]), _steps(first[own]), _packed(second[own]), _packed(times[own])))
            return pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["slice", *_COLUMNS])

        usual, others, size = [], [], 0
        for batch in batches:
            for words in hashed_words(batch["text"], EXACT):
                if not len(words.hashes):
                    continue
                first, second = word_pairs(words, vocabulary)
                known = (first >= 0) & (second >= 0)
                usual.append(np.unique(first[known] << _BITS | second[known], return_counts=True))
                first, second = first[~known], second[~known]
                others.append(_summed(_joined(first, second), np.ones(len(first), np.int64), first, second))
                size += len(usual[-1][0]) + len(others[-1][0])
                if size > HELD_PAIRS:
                    yield sent()
                    usual, others, size = [], [], 0
        if usual:
            yield sent()

    def listed(columns: dict[str, np.ndarray]) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(next(iter(columns.values())))], pa.int32()),
                                        pa.StructArray.from_arrays([*map(pa.array, columns.values())], [*columns]))

    def merge(rows: pa.Table) -> pa.Table:
        number = rows["slice"][0].as_py()
        column = {c: rows[c].to_pylist() for c in rows.column_names[1:]}
        numbers, n = _summed(_all(column["pairs"], _from_steps), _all(column["counts"]))
        pairs = _pairs_of(numbers, number, slices, n_usual)
        first, second = _all(column["first"], _from_steps), _all(column["second"])
        keys, times, first, second = _summed(_joined(first, second), _all(column["times"]), first, second)
        begins = (first < 0) & (_slice_of(first, slices) == number)
        ends = (second < 0) & (_slice_of(second, slices) == number)
        # a pair of two other words lies in both their slices, and counts in that of the first
        counted = begins | (first >= 0)
        usual = _word_figures(np.arange(n_usual + 1), pairs >> _BITS, pairs & ((1 << _BITS) - 1), n)
        names, at = np.unique(np.concatenate([first, second]), return_inverse=True)
        figures = _word_figures(names, at[: len(first)], at[len(first) :], times)
        rare = (figures["word"] < 0) & (_slice_of(figures["word"], slices) == number)
        known = figures["word"] >= 0
        here = usual["total"] + usual["before"] > 0
        words = {c: np.concatenate([usual[c][here], figures[c][known]]) for c in usual}
        rare = {c: v[rare] for c, v in figures.items()}
        common, kept = n >= frequent, (n > 1) & (n < frequent)
        often = np.flatnonzero(times > 1)
        often = often[np.argsort(first[often])]
        upto = lambda values: np.bincount(np.minimum(values, 5), minlength=6)[1:]
        out = [{"slice": number, "pairs": _steps(numbers[kept]), "counts": _packed(n[kept]), "first": _packed(first[often]),
                "second": _packed(second[often]), "times": _packed(times[often]),
                "rare": [_steps(rare["word"]), *[_packed(rare[c]) for c in _OF_WORD]],
                "seen": (upto(n) + upto(times[counted])).tolist(), "follow": upto(rare["before"]).tolist()}]
        both = np.flatnonzero(ends & (first < 0))
        before = rare["before"][_find(rare["word"], second[both])[0]] if len(both) else both
        for s, at in enumerate(_by_slice(_slice_of(first[both], slices), slices)):
            if len(at):
                out.append({"slice": s, "first": _packed(first[both[at]]), "second": _packed(second[both[at]]), "times": _packed(before[at])})
        table = pa.Table.from_pylist(out, pa.schema([
            ("slice", pa.int64()), *[(c, pa.binary()) for c in _COLUMNS],
            ("rare", pa.list_(pa.binary())), ("seen", pa.list_(pa.int64())), ("follow", pa.list_(pa.int64()))]))
        none = [None] * (len(out) - 1)
        for name, values in (("common", listed({"pair": pairs[common], "n": n[common]})), ("words", listed(words))):
            table = table.append_column(name, pa.chunked_array([values, pa.array(none, values.type)]))
        return table

    return texts.select("text").mapInArrow(gather, _TABLE).groupBy("slice").applyInArrow(
        merge, _TABLE + ", rare array<binary>, seen array<long>, follow array<long>, common array<struct<pair:long,n:long>>, "
                        "words array<struct<word:long,once:long,twice:long,more:long,total:long,before:long>>")


def _discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from how many have counts of 1 to 4."""
    if not n.all():  # too few to estimate from
        return np.array([0, 0.5, 0.75, 0.75])
    y = n[0] / (n[0] + 2 * n[1])
    return np.concatenate([[0], np.clip([i + 1 - (i + 2) * y * n[i + 1] / n[i] for i in range(3)], 0.05, [0.95, 1.9, 2.8])])


def fit_model(texts: DataFrame) -> tuple[Model, DataFrame, int]:
    """The language model of the column text, the table of its slices, and their number."""
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    frequent, slices = max(1, -(-size // VOCABULARY_SHARE)), buckets_for(size, SLICE_TEXT)
    usual = stored(usual_words(texts, frequent, slices), "usual-words").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    order = np.argsort(usual["word"].to_numpy())
    vocabulary = Vocabulary(usual["word"].to_numpy()[order], order + 1)

    table = stored(count_pairs(texts, vocabulary, slices, max(2, frequent)), "word-pairs")
    common = table.select(F.inline("common")).toArrow().sort_by("pair")
    words = stored(table.select(F.inline("words")).groupBy("word").agg(*[F.sum(c).alias(c) for c in _OF_WORD]),
                   "word-figures").toArrow()
    sums = table.agg(*[F.sum(F.col(c)[i]) for c in ("seen", "follow") for i in range(5)]).first()
    seen, follow = np.array([n or 0 for n in sums], np.int64).reshape(2, 5)

    def by_word(name: str) -> np.ndarray:
        out = np.zeros(len(vocabulary.hashes) + 1, np.int64)
        out[words["word"].to_numpy()] = words[name].to_numpy()
        return out

    discounts, before, totals = _discounts(seen[:4].astype(float)), by_word("before"), by_word("total")
    follow = follow + np.bincount(np.minimum(before, 5), minlength=6)[1:]
    short = _discounts(follow[:4].astype(float))
    shorter = (short, float(follow @ short[[1, 2, 3, 3, 3]] / max(follow.sum(), 1)), int(seen.sum()))
    backoffs = _left(discounts, *map(by_word, _OF_WORD[:3])) / np.maximum(totals, 1)
    return Model(vocabulary, common["pair"].to_numpy(), common["n"].to_numpy(), discounts, totals, backoffs,
                 _shorter(before, *shorter), *shorter), table.select("slice", *_COLUMNS, "rare"), slices


def _left(discounts: np.ndarray, once: np.ndarray, twice: np.ndarray, more: np.ndarray) -> np.ndarray:
    """What the discounts take from the pairs that begin with a word."""
    return discounts[1] * once + discounts[2] * twice + discounts[3] * more


def surprises(model: Model, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Minus the log-probability of the second word after the first, for pairs of usual words."""
    first, second = pairs >> _BITS, pairs & ((1 << _BITS) - 1)
    own = (counts - model.discounts[np.minimum(counts, 3)]) / np.maximum(model.totals[first], 1)
    return -np.log(own + model.backoffs[first] * model.chances[second])


class _Slice:
    """A slice of the model, from its rows in the table of count_pairs."""

    def __init__(self, model: Model, rows: list[dict], slices: int):
        self.model, self.number, self.slices = model, rows[0]["slice"], slices
        own = next(r for r in rows if r["rare"] is not None)
        self.pairs, self.counts = _from_steps(own["pairs"]), _unpacked(own["counts"])
        self.often, self.times = self._table([own])
        self.follows, self.before_second = self._table([r for r in rows if r["rare"] is None])
        self.words, once, twice, more, self.totals, self.before = _from_steps(own["rare"][0]), *map(_unpacked, own["rare"][1:])
        self.backoffs = _left(model.discounts, once, twice, more) / np.maximum(self.totals, 1)

    @staticmethod
    def _table(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        first, second, values = (_all([r[c] for r in rows]) for c in ("first", "second", "times"))
        keys = _joined(first, second)
        order = np.argsort(keys)
        return keys[order], values[order]

    def usual(self, numbers: np.ndarray) -> np.ndarray:
        """Surprises of pairs of usual words, by their numbers; those not in the table were seen once."""
        at, there = _find(self.pairs, numbers)
        counts = np.ones(len(numbers), np.int64)
        counts[there] = self.counts[at[there]]
        return surprises(self.model, _pairs_of(numbers, self.number, self.slices, len(self.model.totals) - 1), counts)

    def others(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Surprises of pairs with a word of this slice: the first, unless that is usual."""
        model, keys = self.model, _joined(first, second)
        at, there = _find(self.often, keys)
        counts = np.ones(len(keys), np.int64)
        counts[there] = self.times[at[there]]
        totals, backoffs, before = np.empty(len(keys)), np.empty(len(keys)), np.zeros(len(keys), np.int64)
        known, rare = first >= 0, first < 0
        totals[known], backoffs[known] = model.totals[first[known]], model.backoffs[first[known]]
        at = _find(self.words, first[rare])[0]
        totals[rare], backoffs[rare] = self.totals[at], self.backoffs[at]
        here, there = known & (second < 0), rare & (second < 0)
        before[here] = self.before[_find(self.words, second[here])[0]]
        before[there] = self.before_second[_find(self.follows, keys[there])[0]]
        chances = _shorter(before, model.short_discounts, model.spare, model.kinds)
        chances[second >= 0] = model.chances[second[second >= 0]]
        return -np.log((counts - model.discounts[np.minimum(counts, 3)]) / totals + backoffs * chances)


def slice_answers(texts: DataFrame, model: Model, table: DataFrame, slices: int) -> DataFrame:
    """What each slice of the model adds to the surprise of texts, in one row for a whole batch of them.

    places and sums are packed: numbers of texts in the batch, and their summed
    surprise in this slice. One row of each batch also has the texts' ids, their
    numbers of words and the summed surprise of their frequent pairs (near).
    """
    # tasks get only the parts of the model that they use
    vocabulary, common, common_surprise = model.words, model.pairs, surprises(model, model.pairs, model.counts)
    figures = model._replace(words=None, pairs=None, counts=None)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch["text_id"].to_numpy()
            for words in hashed_words(batch["text"], EXACT):
                n = np.diff(words.bounds)
                if not n.any():
                    continue
                own = ids[words.first : words.first + len(n)]
                number += 1
                # with the texts in it, the name never stands for other texts when a task is run again
                name = int(mix(mix(own.view(np.uint64) + np.arange(len(n), dtype=np.uint64)).sum(keepdims=True) + np.uint64(number)).view(np.int64)[0])
                text = np.repeat(np.arange(len(n)), n)
                first, second = word_pairs(words, vocabulary)
                known = np.flatnonzero((first >= 0) & (second >= 0))
                others = np.flatnonzero((first < 0) | (second < 0))
                pairs = first[known] << _BITS | second[known]
                at, frequent = _find(common, pairs)
                near = np.bincount(text[known[frequent]], common_surprise[at[frequent]], len(n))
                pairs, known = pairs[~frequent], known[~frequent]
                order = np.argsort(pairs)
                pairs, known = pairs[order], known[order]
                others = others[np.argsort(first[others], kind="stable")]
                home = np.where(first[others] < 0, first[others], second[others])
                where, numbers = _dealt(pairs, slices, len(vocabulary.hashes))
                rows = []
                for s, (a, b) in enumerate(zip(_by_slice(where, slices), _by_slice(_slice_of(home, slices), slices))):
                    if len(a) or len(b) or not s:
                        b = others[b]
                        rows.append((s, name, _steps(numbers[a]), _steps(first[b]), _packed(second[b]),
                                     _packed(np.concatenate([text[known[a]], text[b]])),
                                     None if s else own.tobytes(), None if s else n.tobytes(), None if s else near.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 2 + [pa.binary()] * 7)],
                    ["slice", "batch", "pairs", "first", "second", "places", "ids", "n", "near"])

    def look_up(asked: pa.Table, held: pa.Table) -> pa.Table:
        part, out = _Slice(figures, held.to_pylist(), slices) if len(asked) and len(held) else None, []
        for row in (r for b in asked.to_batches(1) for r in b.to_pylist()):
            # a slice without pairs is only asked for none
            values = np.empty(0) if part is None else np.concatenate([
                part.usual(_from_steps(row["pairs"])), part.others(_from_steps(row["first"]), _unpacked(row["second"]))])
            texts, at = np.unique(_unpacked(row["places"]), return_inverse=True)
            out.append({"batch": row["batch"], "places": _steps(texts), "sums": np.bincount(at, values, len(texts)).tobytes(),
                        "ids": row["ids"], "n": row["n"], "near": row["near"]})
        return pa.Table.from_pylist(out, pa.schema([("batch", pa.int64()), *[(c, pa.binary()) for c in ("places", "sums", "ids", "n", "near")]]))

    asked = texts.select("text_id", "text").mapInArrow(
        gather, "slice long, batch long, pairs binary, first binary, second binary, places binary, ids binary, n binary, near binary")
    return asked.groupBy("slice").cogroup(table.groupBy("slice")).applyInArrow(
        look_up, "batch long, places binary, sums binary, ids binary, n binary, near binary")


def text_surprise(texts: DataFrame, model: Model, table: DataFrame, slices: int) -> DataFrame:
    """text_id and surprise, the mean over the words of a text, for texts with words.

    The texts must be among those that the model was fitted on.
    """

    def add_up(answers: pa.Table) -> pa.Table:
        rows = answers.to_pylist()
        head = next(r for r in rows if r["ids"] is not None)
        ids, n, total = np.frombuffer(head["ids"], np.int64), np.frombuffer(head["n"], np.int64), np.frombuffer(head["near"]).copy()
        for row in rows:
            total[_from_steps(row["places"])] += np.frombuffer(row["sums"])
        return pa.table({"text_id": ids, "total": total, "n": n}).filter(pa.array(n > 0))

    # equal texts add up to a multiple of both sums
    return (slice_answers(texts, model, table, slices).groupBy("batch").applyInArrow(add_up, "text_id long, total double, n long")
            .groupBy("text_id").agg((F.sum("total") / F.sum("n")).alias("surprise")))


def _by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values between bounds."""
    sums = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return np.diff(sums[bounds])


def _repeated(words: Words) -> np.ndarray:
    """Per text, how many words lie in three-word windows that it has twice or more."""
    h, n = words.hashes, len(words.hashes)
    covered = np.zeros(n, bool)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    if n > 2:
        own = np.flatnonzero(text[2:] == text[:-2])
        window = mix(mix(mix(h[own]) + h[own + 1]) + h[own + 2]) + text[own].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(window, kind="stable")
        same = window[order][1:] == window[order][:-1]
        twice = own[order[np.append(same, False) | np.append(False, same)]] if len(own) else own
        for i in range(3):
            covered[twice + i] = True
    return _by_text(covered, words.bounds)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def text_statistics(text: Column) -> Column:
    """Word counts of a text."""

    @F.arrow_udf("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long>")
    def measure(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[] for _ in range(4)]
        for words in hashed_words(texts, EXACT):
            inside = EXACT[words.data] != 0
            for column, values in zip(columns, (
                    np.diff(words.bounds), _by_text(inside & _BEGINS_CHARACTER[words.data], words.cuts),
                    _by_text(_IS_SYMBOL[words.data], words.cuts), _repeated(words))):
                column.append(values)
        counts = [pa.array(np.concatenate(c or [np.empty(0)]).astype(np.int64)) for c in columns]
        counts.insert(3, pa.array([_repeated_lines(t) for t in texts.to_pylist()], pa.int64()))
        return pa.StructArray.from_arrays(counts, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])

    return measure(text)


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Counts, surprise (log-perplexity per word), base_failed and kept for every row.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEATED percent of
    them in repeated three-word windows. Of the others those are kept whose
    surprise lies in the band of their language (see FENCE and LEAST_SHARE). A null
    language is one of its own.
    Null and empty texts have no words and fail. An empty table gives no rows.
    """
    named = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
                        F.coalesce(F.col(f"`{language}`"), F.lit("")).alias("language"),
                        F.xxhash64(f"`{text}`").alias("text_id"))
    model, table, slices = fit_model(named)
    rounds = min(ROUNDS, -(-slices // ROUND_SLICES))
    surprise = reduce(DataFrame.unionByName, [
        stored(text_surprise(named.filter(F.pmod("text_id", F.lit(rounds)) == i), model, table, slices), "text-surprise")
        for i in range(rounds)])
    measured = stored(named.select("key", "language", "text_id", text_statistics(F.col("text")).alias("found"))
                      .select("key", "language", "text_id", "found.*"), "text-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    measured = measured.join(small_side(surprise, surprise.count(), 24), "text_id", "left").withColumn("base_failed", failed)
    quartile = lambda q: F.percentile_approx("surprise", F.lit(q), F.lit(10_000))
    bands = stored(measured.filter("not base_failed").groupBy("language").agg(
        (LEAST_SHARE * quartile(0.5)).alias("low"),
        (quartile(0.75) + FENCE * (quartile(0.75) - quartile(0.25))).alias("high")), "perplexity-bands")
    kept = ~F.col("base_failed") & F.col("surprise").between(F.col("low"), F.col("high"))
    return measured.join(small_side(bands, bands.count(), 64), "language", "left").select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"), "surprise", "low", "high")


def drop_low_quality(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of docs that judge_quality keeps, all columns as they were."""
    return without(docs, key, judge_quality(docs, key=key, **options).filter("not kept"))


def judged_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word statistics and the verdict of every document."""
    return judge_quality(spark.read.parquet(f"{base_dir}/documents.parquet"))
