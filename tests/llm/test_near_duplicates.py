"""Near-duplicate components against comparing every pair."""

import random

import pytest

from errorlens.llm import near_duplicates as nd


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split()
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def plain(texts, width, similarity=80):
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and root[i] != root[j] and 100 * len(a & b) >= similarity * len(a | b):
                    low, high = sorted((root[i], root[j]))
                    root = [low if r == high else r for r in root]
                    changed = True
    return [len(s) for s in sets], root


def made(seed, groups=25):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice("klmnop") + rng.choice("é12345")
    texts = [None, "", " \n", "one", "ONE", "one two", "One  two", "Two one"]
    for _ in range(groups):
        base = [word() for _ in range(rng.randint(3, 90))]
        for _ in range(rng.choice([1, 2, 5, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 12))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width,limits", [(2, {}), (5, {"CROWDED": 3}), (2, {"CROWDED": 2, "BLOCK_BYTES": 2000})])
def test_against_all_pairs(spark, monkeypatch, width, limits):
    for name, value in limits.items():
        monkeypatch.setattr(nd, name, value)
    texts = made(width)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component int")
    got = {r["doc_id"]: r for r in nd.near_duplicates(docs, width=width).collect()}
    sizes, roots = plain(texts, width)
    assert [got[i]["n_shingles"] for i in range(len(texts))] == sizes
    assert [got[i]["component_id"] for i in range(len(texts))] == roots


def test_removal_and_empty_table(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made(9, 5))], "doc_id long, text string, id string")
    kept = nd.drop_near_duplicates(docs, width=2)
    assert kept.columns == docs.columns
    roots = plain([r["text"] for r in docs.orderBy("doc_id").collect()], 2)[1]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(roots))
    assert nd.near_duplicates(docs.filter("false")).count() == 0
