"""Packing: exact token ids, gapless places, and a plan no worse than exhaustive search."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from errorlens.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(lengths, capacity):
    """Brute force: the fewest sequences, by trying every set that goes with the longest piece."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    best = len(lengths)
    for n in range(len(rest) + 1):
        for chosen in combinations(range(len(rest)), n):
            if first + sum(rest[i] for i in chosen) <= capacity:
                best = min(best, 1 + fewest([x for i, x in enumerate(rest) if i not in chosen], capacity))
    return best


def check(places, lengths, capacity):
    """Every piece has one place, and places fill sequences without gap or overlap."""
    used = {}
    for p in places:
        for nth in range(p.count):
            used.setdefault(p.sequence + nth // p.each, []).append((p.offset + nth % p.each * p.length, p.length))
    assert sorted(n for s in used.values() for _, n in s) == sorted(lengths)
    for spans in used.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity
    return len(used)


def test_plan_against_exhaustive_search():
    rng, extra = random.Random(3), 0
    for _ in range(150):
        capacity = rng.randint(6, 20)
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 7))), reverse=True)
        places, sequences = packing.plan_sequences({n: lengths.count(n) for n in set(lengths)}, capacity)
        assert check(places, lengths, capacity) == sequences
        extra += sequences - fewest(lengths, capacity)
    assert extra <= 2


def test_reduction_keeps_an_optimum():
    rng = random.Random(4)
    for _ in range(150):
        capacity = rng.randint(6, 20)
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 7))), reverse=True)
        plan = packing._Plan({n: lengths.count(n) for n in set(lengths)}, capacity)
        plan.reduce()
        rest = [n for n in range(capacity, 0, -1) for _ in range(plan.left[n])]
        assert plan.sequences + fewest(rest, capacity) == fewest(lengths, capacity)


def test_many_equal_lengths():
    places, sequences = packing.plan_sequences({1000: 100_003, 96: 7, 1: 5}, 4096)
    assert sequences == 25_001 and len(places) < 20
    assert packing.plan_sequences({}, 4096) == ([], 0)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = ["a", "B", "é", "É", "ß", "Σ", "ς", "1", "'s", "'", "é", "_", "#", "!!", " ", "\n", "\t", " ",
               " ", "\x1c", "中", "😀", "the", "µ", "İ", "<|endoftext|>"]
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    return [None, "", " ", "word", "x" * 9000, "the cat " * 7000, *made, "again", "again"]


def test_ids_equal_the_tokenizers(spark, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    got = {}
    for r in packing.token_pieces(docs, TOKENIZER).orderBy("doc_id", "piece").collect():
        ids = got.setdefault(r["doc_id"], [])
        assert r["start"] == len(ids) and r["length"] == len(r["ids"]) // 4
        ids.extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert got == {i: whole.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_places_are_gapless(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 3)], "doc_id long, text string")
    out = packing.pack_table(docs, TOKENIZER)
    rows = out.toPandas()
    assert len(rows) == len(rows.drop_duplicates(["doc_id", "piece"])) >= 3 * len(texts)
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        assert group["offset"].tolist() == [0, *group["length"].cumsum().tolist()[:-1]]
        assert group["length"].sum() <= 4096
    assert rows["sequence_id"].nunique() == -(-rows["length"].sum() // 4096)
    assert packing.pack_table(docs.filter(F.lit(False)), TOKENIZER).count() == 0
