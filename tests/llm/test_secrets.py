"""Secrets against look-alikes, on held-out texts. All keys here are made up."""

import random

from errorlens.llm import secrets


def made(seed, n):
    rng = random.Random(seed)
    code = lambda letters, size: "".join(rng.choice(letters) for _ in range(size))
    words = lambda: " ".join(rng.choice(["the", "server", "reads", "value", "from", "table"]) for _ in range(8))
    rows = []
    for i in range(n):
        secret = i % 2
        if secret:
            text = f'{words()} {rng.choice(["token", "api_key"])} = "{code("0123456789abcdef", 40)}" {words()}'
        else:
            text = f"{words()} {rng.choice([code('0123456789', 18), 'table-value-from-server-' + code('12', 2)])} {words()}"
        rows.append((seed * 10_000 + i, text, f"src/{i}.py", secret))
    return rows


def test_forest_on_labelled_findings(spark):
    rows = made(1, 200) + made(2, 100)
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, source string")
    found = secrets.proposed_secrets(docs).select("key", "first", "last").collect()
    truth = {r[0]: r[3] for r in rows}
    labels = spark.createDataFrame([(r["key"], r["first"], r["last"], truth[r["key"]]) for r in found if r["key"] < 20_000],
                                   "doc_id long, first int, last int, label int")
    out = [r for r in secrets.find_secrets(docs, labels).collect() if r["doc_id"] >= 20_000]
    assert len(out) == 100 and sum(r["secret"] == bool(truth[r["doc_id"]]) for r in out) >= 98


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 0.5), (2, "", "a", 0.5), (3, "é token=abcdefgh12345678ijkl", None, 0.5),
                                  (3, "é token=abcdefgh12345678ijkl", None, 0.5), (4, "a" * 90_000, "b", 0.5)],
                                 "doc_id long, text string, source string, score double")
    out = secrets.find_secrets(docs).collect()
    assert [(r["doc_id"], r["first"], r["last"], r["secret"]) for r in out] == [(3, 8, 28, True)] * 2
    assert secrets.find_secrets(docs.filter("false")).count() == 0
