"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from errorlens.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, most):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_words = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    asked = {}
    for key, text in items:
        asked.setdefault(key, set()).update(terms(text))
    out = []
    for item, own in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in own if holders[t]}
        scored = []
        for key, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // max(n_words, 1)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if c[t])
            if score > 0:
                scored.append((-score, key is not None, key or 0, key))
        out += [(item, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scored, key=lambda s: s[:3])[:most])]
    return out


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


@pytest.mark.parametrize("limits", [{}, {"BLOCK_WORDS": 900, "ITEMS_AT_ONCE": 3, "RANGES_AT_ONCE": 4}])
@pytest.mark.parametrize("most", [5, 50])
def test_against_scoring_every_document(spark, monkeypatch, limits, most):
    for name, value in limits.items():
        monkeypatch.setattr(rs, name, value)
    rng = random.Random(most)
    words = [f"w{i}" for i in range(300)] + ["Été", "the", "THE", "of"]
    draw = lambda n: " ".join(words[min(int(rng.paretovariate(0.4)), len(words)) - 1] for _ in range(n))
    docs = [(i, draw(rng.choice([0, 1, 5, 40, 200]))) for i in range(400)]
    docs += [(None, "the w5, w7"), (5, "w9 w9"), (5, "w9 w9"), (9000, None), (9001, "w200 " * 3000)]
    docs += [(10_000 + i, "w3 w8 w200") for i in range(80)]
    rng.shuffle(docs)
    items = [(i, draw(12)) for i in range(12)] + [(3, "w200"), (None, "of w8"), (50, None), (51, "unseen"), (52, "")]
    index = rs.term_index(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, term int"))
    got = rs.ranked_search(index, spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int"), most)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    want = plain(docs, items, most)
    assert rows_of(got) == sorted(want, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rs.ranked_search(rs.term_index(docs.filter("false")), items).count() == 0
    assert rs.ranked_search(rs.term_index(docs), items.filter("false")).count() == 0


def test_sample_documents(spark, sf_small):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{sf_small}/{name}.parquet").select(*columns).collect()]
    want = plain(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"), 50)
    assert rows_of(rs.ranked_documents(spark, sf_small)) == sorted(want)
