"""Store intermediate tables in the folder that all executors share."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens.sources.store import store_root

#: Largest estimated size of a table that is sent whole to every executor.
BROADCAST_BYTES = 32 << 20
#: While a table is written, Spark deletes the shuffle files of each finished job at once, not when its driver next
#: collects garbage, and sends Python long texts in batches of few bytes.
WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                  "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder path of this call's own in the session's shared storage."""
    return f"{store_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as a table and read it back: no later step repeats the work behind it.

    The copy lies in shared storage, so the loss of an executor takes no part of it.
    What was shuffled to make it is deleted.
    """
    path, conf = fresh_folder(df.sparkSession, name), df.sparkSession.conf
    before = {setting: conf.get(setting) for setting in WRITE_SETTINGS}
    try:
        for setting, value in WRITE_SETTINGS.items():
            conf.set(setting, value)
        df.write.parquet(path)
    finally:
        for setting, value in before.items():
            conf.set(setting, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """Broadcast df if its counted rows fit BROADCAST_BYTES; else leave a shuffle join."""
    return F.broadcast(df) if rows * row_bytes <= BROADCAST_BYTES else df


def without(df: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows of df whose key is not in `dropped`, a table of that column; null keys stay."""
    dropped = stored(dropped.select(key), "dropped-keys")
    return df.join(small_side(dropped, dropped.count(), 16), key, "left_anti").select(
        *[F.col(f"`{c}`") for c in df.columns])


def buckets_for(total_bytes: int, bucket_bytes: int) -> int:
    """How many buckets of at most about bucket_bytes hold total_bytes."""
    return max(1, math.ceil(total_bytes / bucket_bytes))


def whole_groups(batches: Iterator[pa.RecordBatch], by: str, rows: int) -> Iterator[pa.Table]:
    """Join batches sorted by a column to tables of about `rows` rows that split none of its values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(map(len, held)) < rows:
            continue
        values = batch[by].to_numpy(zero_copy_only=False)
        cut = int(np.flatnonzero(values == values[-1])[0])
        if cut:
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)
