"""Streaming jobs equal their batch results, across batches and a restart."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from errorlens.plans import preparation as prep
from errorlens.sources import extract
from errorlens.sources.tables import read_table
from errorlens.streaming.extract_stream import read_sink, start_extract_stream
from errorlens.streaming.latest_sale import compact, latest_sales, read_latest, start_upsert_stream


def _multiset(df):
    return Counter(map(tuple, df.collect()))


def _two_drops(spark, base_dir):
    """Split the transactions into two drops of several files each (later drop first in time)."""
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(scratch, "transactions")
    rows = read_table(spark, base_dir, "predictions_2017")
    late = rows.where(F.col("transactiondate") >= "2017-07-01")
    early = rows.where(F.col("transactiondate") < "2017-07-01")
    return scratch, source, late, early


def test_extract_stream_restart(spark, odd_dir):
    scratch, source, first, second = _two_drops(spark, odd_dir)
    properties = read_table(spark, odd_dir, "properties_2017")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    first.repartition(3).write.parquet(source)
    start_extract_stream(spark, source, properties, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    second.repartition(3).write.mode("append").parquet(source)
    start_extract_stream(spark, source, properties, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    start_extract_stream(spark, source, properties, sink, ckpt).awaitTermination()
    expected = prep.narrow_extract(spark, odd_dir)
    assert _multiset(read_sink(spark, sink).select(*extract.NARROW_COLUMNS)) == _multiset(expected)


def test_upsert_stream_restart(spark, odd_dir):
    scratch, source, first, second = _two_drops(spark, odd_dir)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    first.repartition(3).write.parquet(source)
    start_upsert_stream(spark, source, table, ckpt, max_files_per_trigger=1).awaitTermination()
    second.repartition(4).write.mode("append").parquet(source)
    start_upsert_stream(spark, source, table, ckpt, max_files_per_trigger=3).awaitTermination()
    got = read_latest(spark, table)
    expected = latest_sales(read_table(spark, odd_dir, "predictions_2017"))
    assert _multiset(got) == _multiset(expected)
    stored = sum(spark.read.parquet(os.path.join(table, "batches", v)).count()
                 for v in os.listdir(os.path.join(table, "batches")))
    assert stored <= first.count() + second.count()  # no batch rewrites what others brought
    compact(spark, table)
    assert len(read_latest(spark, table).inputFiles()) < len(got.inputFiles())
    assert _multiset(read_latest(spark, table)) == _multiset(expected)
    # Each parcel keeps one date, and no (parcel, id) appears twice.
    assert got.groupBy("parcelid").agg(F.countDistinct("transactiondate").alias("d")).where("d > 1").count() == 0
    assert got.groupBy("parcelid", "id").count().where("count > 1").count() == 0
