"""Tables stored between the steps of a job."""

import time
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from errorlens.llm import stages


def shuffle_files(spark) -> set[Path]:
    folder = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {path for top in folder for path in Path(top).rglob("shuffle_*.data")}


def test_stored_leaves_no_shuffle_files_and_no_settings(spark):
    settings = {name: spark.conf.get(name) for name in stages.WRITE_SETTINGS}
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count()
    table = stages.stored(counts, "counts")
    until = time.time() + 10
    while shuffle_files(spark) - before and time.time() < until:  # Spark deletes them in the background
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert sorted(map(tuple, table.collect())) == sorted((i, len(range(i, 1000, 7))) for i in range(7))
    with pytest.raises(PySparkException):
        stages.stored(counts.select(F.raise_error(F.lit("made up for the test"))), "failed")
    assert {name: spark.conf.get(name) for name in settings} == settings


def test_long_texts_reach_python_in_small_batches(spark):
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    sizes = [r["size"] for r in stages.stored(texts.mapInArrow(measure, "size long"), "sizes").collect()]
    assert sum(sizes) > 40 << 20 and max(sizes) < 8 << 20
