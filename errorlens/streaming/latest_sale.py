"""A stored table of each parcel's latest sales, upserted from a transaction stream.

For each parcel the table holds the distinct sales at the latest date seen
so far: a later date replaces the parcel's rows, an equal date adds rows,
an earlier date or a repeated row changes nothing.  Every micro-batch writes
only its own latest sales, as a folder named by the batch id that counts
once its ``_SUCCESS`` marker exists, so a batch costs what it brings and not
what the table holds.  Readers merge the folders.  A batch replayed after a
failure writes the same rows again, which the merge takes once.  From time
to time ``compact`` stores the merged table, from which later reads start.
The merge is a grouped maximum and a semi join, so no parcel's rows are
gathered into one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from errorlens.sources import extract
from errorlens.sources.store import complete_versions, store_path
from errorlens.sources.tables import absolute_source, table_path
from errorlens.streaming.extract_stream import transaction_stream

COLUMNS = ("parcelid", "id", "transactiondate", "logerror")
SCHEMA = "parcelid bigint, id bigint, transactiondate date, logerror double"


def latest_sales(rows: DataFrame) -> DataFrame:
    """Distinct rows at each parcel's latest date."""
    return extract.latest_per_key(rows.select(*COLUMNS).distinct(), "parcelid", "transactiondate")


def _batch_of(version: str) -> int:
    return int(version.rsplit("/", 1)[1][1:].split("-", 1)[0])


def _parts(spark: SparkSession, table_dir: str) -> list[str]:
    """The newest compacted table, if any, and the batches written after those it holds."""
    whole = complete_versions(spark, f"{table_dir}/compacted")[-1:]
    held = _batch_of(whole[0]) if whole else -1
    return whole + [v for v in complete_versions(spark, f"{table_dir}/batches") if _batch_of(v) > held]


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of the newest complete batch."""
    parts = _parts(spark, table_dir)
    if not parts:
        return spark.createDataFrame([], SCHEMA)
    return latest_sales(spark.read.schema(SCHEMA).parquet(*parts))


def compact(spark: SparkSession, table_dir: str) -> None:
    """Store the merged table so that later reads need not merge the batches up to now.

    Run it while no stream writes, or while one does: batches that finish later are
    merged on top.  Older folders stay for readers that still use them.
    """
    parts = _parts(spark, table_dir)
    if len(parts) > 1:
        merged = latest_sales(spark.read.schema(SCHEMA).parquet(*parts))
        merged.write.parquet(_folder(f"{table_dir}/compacted", max(map(_batch_of, parts))))


def _folder(parent: str, batch_id: int) -> str:
    return f"{parent}/v{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def start_upsert_stream(spark: SparkSession, transactions_path: str, table_dir: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start upserting arriving transactions into the table under ``table_dir``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest_sales(batch).write.parquet(_folder(f"{table_dir}/batches", batch_id))

    stream = transaction_stream(spark, transactions_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_latest_sale_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the upsert stream over ``base_dir``'s transactions and read the table."""
    folder = store_path(spark, "stream_latest_sale", absolute_source(base_dir),
                        extract.definition_key("latest_sale", 2, COLUMNS))
    query = start_upsert_stream(spark, table_path(base_dir, "predictions_2017"),
                                f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return read_latest(spark, f"{folder}/table")


# Equivalent SQL: distinct sales at each parcel's latest transaction date.
LATEST_SALES_SQL = """
SELECT DISTINCT parcelid, id, transactiondate, logerror FROM predictions_2017 p
WHERE transactiondate = (SELECT max(transactiondate) FROM predictions_2017 q
                         WHERE q.parcelid = p.parcelid)
"""
