"""Session settings the jobs are designed around.

Adaptive query execution coalesces small shuffle partitions and splits
skewed join partitions at run time (a parcel or a map cell may hold a large
share of the rows).  Arrow batches are capped so that a batch expanded to
the 924 polynomial terms stays small in Python workers.  Dates are read and
written in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def configure(builder: SparkSession.Builder, checkpoint_dir: str | None = None,
              shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder.

    ``checkpoint_dir`` must be a folder every executor can reach (it holds the
    stored extract and streaming checkpoints).  ``shuffle_partitions`` is best
    set so one partition of the largest shuffle stays well within executor
    memory, e.g. the shuffled bytes divided by 200 MB.
    """
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
