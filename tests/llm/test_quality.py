"""Word statistics and the language model against plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from errorlens.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics(spark):
    texts = [None, "", " \n \n", "a", "a b", "a b c a b c", "A b c a b c", "é#é\n\né#é\n é#é", "a a a a", "x\x85y z \x1c q",
             "one two three\none two three\r\none two three", "😀 " * 60, "| a " * 4000]
    docs = spark.createDataFrame([(i, t, None if i % 3 else "en", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, language int")
    out = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        r, wanted = out[i], plain(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == wanted
        assert r["base_failed"] == (wanted[0] < 50 or 100 * wanted[4] > 50 * wanted[0])
        assert not (r["base_failed"] and r["kept"])
    assert quality.judge_quality(docs.filter("false")).count() == 0


def plain_surprises(texts, discounts):
    """Mean surprise of each text's words under an interpolated Kneser-Ney model, by the textbook."""
    split = [WORD.findall(t) for t in texts]
    rows = [["<s>", *words] for words in split]
    pairs = Counter(p for row in rows for p in zip(row, row[1:]))
    totals, before = Counter(), Counter()
    for (first, second), c in pairs.items():
        totals[first] += c
        before[second] += 1
    off = discounts(Counter(pairs.values()))
    short_off = discounts(Counter(before.values()))
    spare = sum(short_off[min(c, 3)] for c in before.values()) / len(before)
    left = Counter()
    for (first, _), c in pairs.items():
        left[first] += off[min(c, 3)]

    def chance(first, second):
        short = (before[second] - short_off[min(before[second], 3)] + spare) / len(pairs)
        return (pairs[first, second] - off[min(pairs[first, second], 3)] + left[first] * short) / totals[first]

    for first in list(totals)[:20]:
        assert abs(sum(chance(first, w) for w in before) - 1) < 1e-9
    return [-sum(math.log(chance(*p)) for p in zip(row, row[1:])) / len(words) for row, words in zip(rows, split)]


def modified_discounts(seen):
    n1, n2, n3, n4 = (seen[i] for i in range(1, 5))
    if not (n1 and n2 and n3 and n4):
        return [0, 0.5, 0.75, 0.75]
    y = n1 / (n1 + 2 * n2)
    return [0, max(1 - 2 * y * n2 / n1, 0.05), min(max(2 - 3 * y * n3 / n2, 0.05), 1.9), min(max(3 - 4 * y * n4 / n3, 0.05), 2.8)]


def made_up_prose(rng, texts, words=200):
    """Texts made up for the test, in which each of 300 words has only four that may follow it."""
    after = rng.integers(0, 300, (300, 4))
    out = []
    for _ in range(texts):
        at, text = int(rng.integers(300)), []
        for _ in range(words):
            at = int(after[at, rng.integers(4)]) if rng.random() < 0.95 else int(rng.integers(300))
            text.append(f"w{at}" if rng.random() < 0.97 else f"r{rng.integers(10**6)}")
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("share", [2000, 1 << 22])
def test_surprise_is_that_of_a_plain_model(spark, monkeypatch, share):
    monkeypatch.setattr(quality, "VOCABULARY_SHARE", share)
    monkeypatch.setattr(quality, "SLICE_TEXT", 5000)
    texts = made_up_prose(np.random.default_rng(3), 40)
    texts += texts[:1] * 3  # copies
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    wanted = plain_surprises(texts, modified_discounts)
    found = {r["doc_id"]: r["surprise"] for r in quality.judge_quality(docs).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(wanted, rel=1e-9)


def test_shuffled_and_strange_texts_are_rejected(spark):
    rng = np.random.default_rng(2)
    usual = made_up_prose(rng, 150)
    shuffled = [" ".join(rng.permutation(t.split(" "))) for t in usual[:10]]
    strange = [" ".join(f"x{rng.integers(10**9)}" for _ in range(120))]
    texts = usual + shuffled + strange
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in quality.drop_low_quality(docs).collect()}
    assert len(kept & set(range(150))) >= 148 and not kept & set(range(150, len(texts)))


def test_copies_of_a_document_are_kept(spark):
    texts = made_up_prose(np.random.default_rng(4), 60)
    texts += texts[:1] * 60
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert quality.drop_low_quality(docs).count() == len(texts)


def test_rare_words_count_as_themselves(spark, monkeypatch):
    # Both texts are made up for the test, of words below the share; only the first has copies of its pairs.
    monkeypatch.setattr(quality, "VOCABULARY_SHARE", 500)
    monkeypatch.setattr(quality, "SLICE_TEXT", 5000)
    usual = made_up_prose(np.random.default_rng(5), 40)
    seen = " ".join(f"k{i} v{i}" for i in range(60))
    texts = usual + [seen, seen + " end", " ".join(f"x{i} y{i}" for i in range(60))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["surprise"] for r in quality.judge_quality(docs).collect()}
    assert found[40] < found[42] - 0.3


def test_answers_are_one_row_for_each_text(spark, monkeypatch):
    monkeypatch.setattr(quality, "SLICE_TEXT", 2000)
    texts = made_up_prose(np.random.default_rng(6), 50)
    named = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "text_id long, text string").coalesce(1)
    model, table, slices = quality.fit_model(named)
    answers = quality.slice_answers(named, model, table, slices)
    assert slices > 10 and answers.count() <= slices


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_dealt_pairs_keep_their_order_and_spread_evenly(slices):
    first, second = np.meshgrid(np.arange(31), np.arange(1, 31), indexing="ij")
    pairs = (first << 32 | second).ravel()
    where, numbers = quality._dealt(pairs, slices, 30)
    for i in range(slices):
        own = numbers[where == i]
        assert (np.diff(own) > 0).all() and len(own) <= 31 * (30 // slices + 1)
        assert (quality._pairs_of(own, i, slices, 30) == pairs[where == i]).all()
