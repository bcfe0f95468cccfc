"""Rearranged texts against a plain Python version of the same cuts."""

import hashlib
import re

import pytest

from errorlens.llm.fill_in_middle import fill_in_middle, rearranged_documents, restored_text
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, output string, form int"


def expected(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made up for the test: marks, line breaks, letters beyond ASCII and beyond 16 bits, replacement signs.
ODD = ["", None, "a", "one two\nthree\r\n\tfour", "été à Zürich, ſ K", "😀a😀 b😀", "$1 \\2 $3", "<<P", "<P> marked",
       "x<S", "ends with <", "S> begins", "<M", " ", "a" * 5000, "wör😀ld " * 20000]


@pytest.fixture(scope="module")
def made(spark):
    rows = [(i, ODD[i % len(ODD)], "x", 1) for i in range(len(ODD) * 12)] + [(None, "no key", "x", 1), (3, "same key", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = fill_in_middle(docs)
    return rows, out.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()


def test_matches_plain_python(made):
    rows, found = made
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted([tuple(r)[:6] for r in found], key=key) == sorted(
        [(k, *expected(k, t)) for k, t, *_ in rows], key=key)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_texts_are_restored(made):
    rows, found = made
    assert sorted(r["restored"] for r in found) == sorted(t or "" for _, t, *_ in rows)


def test_an_empty_table_gives_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []


def test_digests_of_the_sample_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = []
    for key, text in docs:
        n, form, a, b, output = expected(key, text)
        want.append((key, n, form, a, b, digest(output), digest(text or "")))
    order = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, rearranged_documents(spark, odd_dir).collect()), key=order) == sorted(want, key=order)
