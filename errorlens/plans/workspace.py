"""Shared, reused stages of the preparation job for one source folder.

Several jobs start from the same prepared sales.  A ``Workspace`` builds each
stage once per Spark application and source folder and keeps it persisted
(memory, spilling to disk), so the extract, the four outlier passes and the
flag joins are not recomputed for every report.  Persisted blocks that are
lost with an executor are recomputed from their short lineage: the stored
extract, literal filter bounds and two small joins.  A workspace leases the
stored version it reads, so a refresh by another session can't remove it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from errorlens.sources.store import Lease, lease_latest
from errorlens.sources.tables import absolute_source, read_table

_WORKSPACES: dict[tuple[str, str], "Workspace"] = {}


class Workspace:
    """Lazily built, persisted stages for one (application, source folder)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.source = absolute_source(base_dir)
        self._stages: dict[str, object] = {}
        self._kept: list[DataFrame] = []
        self._leases: dict[str, Lease] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def stage(self, name: str, build):
        """The stage ``name``, building it with ``build()`` on first use."""
        if name not in self._stages:
            self._stages[name] = build()
        return self._stages[name]

    def persisted(self, name: str, build) -> DataFrame:
        """Like ``stage`` for a DataFrame, persisted at MEMORY_AND_DISK."""
        return self.stage(name, lambda: self.keep(build()))

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist a table that belongs to a stage until ``forget``."""
        self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def leased(self, folder: str) -> DataFrame:
        """The newest stored version under ``folder``, which stays at least until ``forget``."""
        return self._lease(folder).read()

    def version(self, folder: str) -> str:
        """The stored version under ``folder`` that this workspace reads."""
        return self._lease(folder).version

    def _lease(self, folder: str) -> Lease:
        if folder not in self._leases:
            self._leases[folder] = lease_latest(self.spark, folder)
        return self._leases[folder]

    def forget(self) -> None:
        """Unpersist every stage, release all leases and start over (after a source refresh)."""
        for lease in self._leases.values():
            lease.release()
        self._leases.clear()
        for df in self._kept:
            df.unpersist()
        self._kept.clear()
        self._stages.clear()


def workspace(spark: SparkSession, base_dir: str) -> Workspace:
    """The workspace of ``base_dir`` in the current Spark application."""
    key = (spark.sparkContext.applicationId, absolute_source(base_dir))
    if key not in _WORKSPACES:
        _WORKSPACES[key] = Workspace(spark, base_dir)
    return _WORKSPACES[key]
