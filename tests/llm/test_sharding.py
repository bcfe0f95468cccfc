"""Sharding: nothing lost, equal shards, a reproducible and thorough shuffle."""

from pyspark.sql import functions as F

from errorlens.llm import sharding


def table(spark, n):
    rows = [(i, None if i % 7 == 0 else f"é{i % 5}", "clash", i) for i in range(n)] + [(3, "é3", "clash", 3)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int")


def test_shards(spark, tmp_path):
    docs = table(spark, 1000)
    out = sharding.write_shards(docs, str(tmp_path / "a"), shards=24, bucket_bytes=2000)
    rows = out.select("shard", "slot", "size", "record.*").toPandas()
    assert len(rows) == 1002
    assert out.select("record.*").exceptAll(docs).count() == 0
    rows.columns = ["at", "place", "size", "doc_id", "text", "shard", "slot"]
    counts = rows["at"].value_counts()
    assert len(counts) == 24 and counts.max() - counts.min() <= 1
    for _, group in rows.groupby("at"):
        assert sorted(group["place"]) == list(range(len(group)))
    assert (rows["size"] == [8 if t is None else 8 + len(t.encode()) for t in rows["text"]]).all()
    order = rows.sort_values(["at", "place"])["doc_id"]
    assert abs(order.reset_index(drop=True).corr(rows.index.to_series())) < 0.2
    again = sharding.write_shards(docs.repartition(5), str(tmp_path / "b"), shards=24, bucket_bytes=2000)
    assert again.exceptAll(out).count() == 0


def test_few_rows_and_none(spark, tmp_path):
    few = sharding.write_shards(table(spark, 1).limit(2), str(tmp_path / "c"), shards=24)
    assert few.count() == 2 and few.agg(F.max("slot")).first()[0] == 0
    none = sharding.write_shards(table(spark, 1).filter("false"), str(tmp_path / "d"), shards=24)
    assert none.count() == 0


def test_one_key_on_many_rows_is_spread(spark, tmp_path):
    rows = spark.range(3000).selectExpr("cast(null as long) doc_id", "concat('text ', id) text")
    sizes = rows.groupBy(sharding.bucket_of(F.struct("doc_id", "text"), 10)).count().toPandas()["count"]
    assert len(sizes) == 10 and sizes.max() < 400
    out = sharding.write_shards(rows, str(tmp_path / "e"), shards=3, bucket_bytes=2000)
    assert sorted(r["count"] for r in out.groupBy("shard").count().collect()) == [1000] * 3
    assert out.select("record.text").distinct().count() == 3000


def test_equal_rows_are_spread(spark, tmp_path):
    rows = spark.range(100_000).selectExpr("7L doc_id", "'same' text").union(
        spark.range(500).selectExpr("id", "cast(null as string)"))
    records = rows.select(F.struct("*").alias("record"), F.lit(1).alias("size"))
    numbered = sharding.numbered_copies(records)
    sizes = numbered.groupBy(sharding.bucket_of(F.struct("record", "copy"), 40)).count().toPandas()["count"]
    assert sizes.sum() == 100_500 and len(sizes) == 40 and sizes.max() < 3000
    assert numbered.filter("record.doc_id = 7 and record.text is not null").select("copy").distinct().count() == 100_000
    out = sharding.write_shards(rows, str(tmp_path / "f"), shards=4, bucket_bytes=50_000)
    assert {(r["record"]["doc_id"], r["count"]) for r in out.groupBy("record").count().collect()
            if r["count"] > 1} == {(7, 100_000)}
    assert out.count() == 100_500
