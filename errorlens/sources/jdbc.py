"""Partitioned reads of the property extract from a relational database.

The extract query runs inside the database as a derived table; Spark splits
it into ``num_partitions`` range queries on a numeric column, so several
executors read in parallel and each holds only its own slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXTRACT_QUERY = """
SELECT s.id AS transaction_id, s.transactiondate, s.parcelid, p.fips, p.latitude, p.longitude,
       p.taxvaluedollarcnt, s.logerror, p.bathroomcnt, p.bedroomcnt,
       p.calculatedfinishedsquarefeet
FROM predictions_2017 s JOIN properties_2017 p ON s.parcelid = p.parcelid
WHERE s.transactiondate BETWEEN '2017-01-01' AND '2017-12-31'
  AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND p.propertylandusetypeid = 261
"""


def read_extract_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                      lower: int, upper: int, num_partitions: int,
                      partition_column: str = "parcelid",
                      query: str = EXTRACT_QUERY) -> DataFrame:
    """Read the extract over JDBC in ``num_partitions`` parallel range slices.

    ``lower`` and ``upper`` only shape the slices (rows outside them land in
    the first and last slice); every row of the query is read exactly once.
    """
    return spark.read.jdbc(
        url=url, table=f"({query}) extract_rows", column=partition_column,
        lowerBound=lower, upperBound=upper, numPartitions=num_partitions,
        properties=properties)
