"""Headed CSV text with an explicit row key, read back with a declared schema.

Spark writes doubles with the shortest text that reads back to the same
value and dates as yyyy-MM-dd, and a null becomes an empty field, which
the reader turns back into null for every non-text column.  Reading never
infers types: the schema written is the schema read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Prepend a distinct long key per row (unique across partitions, not dense)."""
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def write_keyed_csv(df: DataFrame, path: str, key: str = "row_key") -> T.StructType:
    """Write ``df`` with a row key as headed CSV under ``path``; return the written schema."""
    keyed = with_row_key(df, key)
    keyed.write.option("header", True).option("nullValue", "").csv(path)
    return keyed.schema


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema (no inference); empty fields are null."""
    return (spark.read.option("header", True).option("nullValue", "")
            .option("mode", "FAILFAST").schema(schema).csv(path))
