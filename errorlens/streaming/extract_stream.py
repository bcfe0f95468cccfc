"""Build the working extract incrementally from a stream of sale transactions.

Transactions are read as a file stream with a declared schema, filtered to
the sales window, joined to the property records read as a static table,
and appended to a Parquet sink.  The sink's commit log and the query's
checkpoint make the output exactly-once: a stopped query restarted on the
same checkpoint resumes after the last committed batch, so rows are neither
lost nor doubled.  The result equals the batch extract as a multiset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from errorlens import presets
from errorlens.sources import extract
from errorlens.sources.store import is_directory, store_path
from errorlens.sources.tables import SCHEMAS, absolute_source, missing_as_null, read_table, table_path


def transaction_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Sale transactions at ``path`` as a stream, with the declared schema.

    ``path`` is a folder of Parquet files, or a single Parquet file, which is
    then watched in its folder by name.
    """
    reader = spark.readStream.schema(SCHEMAS["predictions_2017"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def extract_rows(transactions: DataFrame, properties: DataFrame) -> DataFrame:
    """The narrow extract's filters, join and columns over a (streaming) transaction frame; NaN is missing."""
    return extract.narrow_extract(properties, missing_as_null(transactions), presets.SINGLE_FAMILY_CODE)


def start_extract_stream(spark: SparkSession, transactions_path: str, properties: DataFrame,
                         sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start appending qualifying rows to ``sink``; progress is kept in ``checkpoint``."""
    rows = extract_rows(transaction_stream(spark, transactions_path, max_files_per_trigger),
                        properties)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Committed rows of a file sink (files of failed batches are ignored)."""
    return spark.read.parquet(sink)


def stream_narrow_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the incremental extract over ``base_dir``'s transactions to completion.

    The sink and checkpoint live in the shared store, keyed by the source
    folder, so running again resumes the same query instead of starting over.
    """
    folder = store_path(spark, "stream_narrow_extract", absolute_source(base_dir),
                        extract.NARROW_DEFINITION)
    properties = read_table(spark, base_dir, "properties_2017")
    query = start_extract_stream(spark, table_path(base_dir, "predictions_2017"), properties,
                                 f"{folder}/rows", f"{folder}/checkpoint")
    query.awaitTermination()
    return read_sink(spark, f"{folder}/rows").select(*extract.NARROW_COLUMNS)
