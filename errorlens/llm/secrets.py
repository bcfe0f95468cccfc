"""Find secrets in texts and let a random forest remove the false ones.

A broad pattern proposes long codes. The forest judges each by its length, how
its characters change between kinds, how much of it common words could cover,
its source path, and the words beside it. It is trained from labelled findings.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens.llm.letters import count_letters, letter_grams
from errorlens.llm.stages import stored

#: Codes of at least 16 characters with a digit.
_CODE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}")
CONTEXT = 32
CREDENTIAL = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|auth|credential|private)"
SAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|docs?/|readme|\.lock|\.min\.)"

#: An n-gram of letters is common if it makes up this share of all text.
COMMON_SHARE = 1e-6
#: Labelled findings the forest is fitted on at most, and how many of either label it needs.
FIT_ROWS = 20_000
LEAST_EXAMPLES = 10
FEATURES = ("length", "changes", "n_distinct", "digits", "coverage", "named", "assigned", "quoted", "sample_path", "in_word")


def proposed_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """key, path, first and last (code points, last exclusive), value, before and after of every long code."""

    @F.arrow_udf("array<struct<first:int,last:int,value:string,before:string,after:string>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[
            {"first": m.start(), "last": m.end(), "value": m[0], "before": t[max(0, m.start() - CONTEXT) : m.start()],
             "after": t[m.end() : m.end() + CONTEXT]} for m in _CODE.finditer(t or "")] for t in texts.to_pylist()],
            pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), *[
                (name, pa.string()) for name in ("value", "before", "after")]])))

    return docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{path}`").alias("path"),
                       F.explode(find(F.col(f"`{text}`"))).alias("found")).select("key", "path", "found.*")


def common_letters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The sorted letter n-grams that are common in all texts together; at most 1 / COMMON_SHARE."""
    counts = count_letters(docs.select(F.col(f"`{text}`").alias("text")))
    total = F.lit(COMMON_SHARE) * (counts.agg(F.sum("n")).first()[0] or 0)
    return np.sort(counts.filter(F.col("n") >= total).select("gram").toArrow()["gram"].to_numpy())


def _value_features(value: Column, common: np.ndarray) -> Column:
    @F.arrow_udf("struct<changes:double,n_distinct:double,coverage:double>")
    def describe(values: pa.Array) -> pa.Array:
        rows = []
        for v in values.to_pylist():
            kinds = ["a" if c.islower() else "A" if c.isupper() else "1" if c.isdigit() else "-" for c in v]
            grams = letter_grams(v.lower())
            known = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams if len(common) else grams < 0
            rows.append({"changes": sum(a != b for a, b in zip(kinds, kinds[1:])) / len(v),
                         "n_distinct": float(len(set(v))), "coverage": float(known.mean())})
        return pa.array(rows, pa.struct([(n, pa.float64()) for n in ("changes", "n_distinct", "coverage")]))

    return describe(value)


def described_secrets(found: DataFrame, common: np.ndarray) -> DataFrame:
    """Add FEATURES to proposed secrets."""
    number = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    size = F.length("value")
    return (found.withColumn("own", _value_features(F.col("value"), common)).select("*", "own.*").drop("own").withColumns({
        "length": number(size), "digits": number(F.length(F.regexp_replace("value", "[^0-9]", "")) / size),
        "named": number(F.col("before").rlike(CREDENTIAL)), "assigned": number(F.col("before").rlike("[=:]\\s*[\"']?$")),
        "quoted": number(F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")),
        "sample_path": number(F.col("path").rlike(SAMPLE_PATH)), "in_word": number(F.col("after").rlike("^[\\w.@]"))}))


def labelled_by_use(described: DataFrame) -> DataFrame:
    """First labels where nobody has reviewed findings: the clear cases, by how a code is used.

    1 for what is assigned to a credential's name, 0 for plain numbers and for
    codes that stand in prose without a name, an assignment or quotes; else null.
    """
    named = (F.col("named") > 0) & (F.col("assigned") > 0) & (F.col("sample_path") == 0)
    prose = (F.col("named") + F.col("assigned") + F.col("quoted") == 0) | (F.col("digits") == 1)
    return described.withColumn("label", F.when(named & (F.col("digits") < 1), 1.0).when(prose, 0.0))


def fit_forest(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """A forest fitted on at most FIT_ROWS findings with FEATURES and label; None if a label is too rare."""
    order = F.xxhash64("value", "before", "after")
    half = [labelled.filter(F.col("label") == label).orderBy(order).limit(FIT_ROWS // 2) for label in (0.0, 1.0)]
    sample = stored(half[0].unionByName(half[1]).select("label", *FEATURES), "secret-examples")
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < LEAST_EXAMPLES:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return RandomForestClassifier(numTrees=20, maxDepth=5, seed=1).fit(vectors.transform(sample))


def find_secrets(docs: DataFrame, labels: DataFrame | None = None, key: str = "doc_id", text: str = "text",
                 path: str = "source") -> DataFrame:
    """key, first, last, score and secret of every proposed code.

    `labels` has reviewed findings: key, first, last and label (1 for a secret).
    Without it, labelled_by_use gives the examples; with too few of either kind
    the score is null and clear cases alone are secrets. Texts without a long
    code, null and empty ones have no rows. Repeated rows repeat their findings.
    """
    found = stored(proposed_secrets(docs, key, text, path), "proposed-secrets")
    described = stored(described_secrets(found, common_letters(docs, text)), "described-secrets")
    if labels is None:
        labelled = labelled_by_use(described)
    else:
        reviewed = labels.select(F.col(f"`{key}`").alias("key"), "first", "last", F.col("label").cast("double").alias("label"))
        labelled = described.join(reviewed.distinct(), ["key", "first", "last"], "left")
    forest = fit_forest(labelled.filter("label is not null"))
    if forest is None:
        scored = labelled.withColumn("score", F.lit(None).cast("double"))
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        scored = forest.transform(vectors.transform(labelled)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(F.col("key").alias(key), "first", "last", "score",
                         F.coalesce(F.col("score") >= 0.5, F.col("label") == 1, F.lit(False)).alias("secret"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every long code in the documents, with the forest's score and verdict."""
    return find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
