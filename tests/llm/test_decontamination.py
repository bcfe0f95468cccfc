"""Benchmark matches against a plain search for every window."""

import random
import re

from pyspark.sql import functions as F

from errorlens.llm import decontamination as dec

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, size):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        wanted = words(item)
        width = min(size, len(wanted))
        for i in range(len(wanted) - width + 1 if width else 0):
            for j in range(len(own) - width + 1):
                if own[j : j + width] == wanted[i : i + width]:
                    hit |= set(range(j, j + width))
                    names |= {name} - {None}
    return len(own), len(hit), sorted(names)


def made(seed):
    rng = random.Random(seed)
    some = lambda n: " ".join(rng.choice(["a", "B", "c", "É", "é", "7", "a.b", "x"]) for _ in range(n))
    items = [(str(i), some(rng.randint(0, 9))) for i in range(6)] + [("1", "a a a a a a"), (None, "c c c c"), ("9", None)]
    texts = [some(rng.randint(0, 60)) for _ in range(60)] + [None, "", "...", "a " * 500, "q " * 500]
    return texts, items


def test_against_plain_search(spark):
    for seed, block in ((1, 1 << 20), (2, 1 << 20), (3, 30)):
        texts, items = made(seed)
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
        bench = spark.createDataFrame(items, "item_id string, text string")
        found = dec.benchmark_matches(F.col("text"), bench, size=4, block_bytes=block)
        for r in docs.withColumn("out", found).collect():
            out = r["out"]
            covered = sum(s["last"] - s["first"] + 1 for s in out["spans"])
            assert (out["n_words"], covered, out["items"]) == plain(r["text"], items, 4)


def test_longest_match():
    bench = dec.benchmark_windows([("1", "a b c d e f g h")], 3)
    out = dec.search_texts(dec.pa.array(["x b c d e f x a b c", "h a b"]), bench).to_pylist()
    assert (out[0]["longest"], out[0]["longest_at"], out[0]["longest_item"]) == (5, 1, "1")
    assert out[0]["spans"] == [{"first": 1, "last": 5}, {"first": 7, "last": 9}] and out[1]["spans"] == []


def test_empty_tables_and_removal(spark):
    texts, items = made(4)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    assert dec.drop_contaminated(docs, bench.filter("false")).count() == len(texts)
    assert dec.drop_contaminated(docs.filter("false"), bench).count() == 0
    kept = dec.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, t in enumerate(texts) if not plain(t, items, 10)[1]}
