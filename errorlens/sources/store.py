"""A shared store for results that are computed once and read many times.

Stored results live under the cluster's shared checkpoint folder, the one
named by ``spark.checkpoint.dir``; that folder must be visible to every
executor, so a lost executor never takes a stored result with it.  Each
result is a folder of versions; a version counts once Spark's ``_SUCCESS``
marker is present, and readers take the newest complete one.

Refreshing writes a new version and then expires old ones, so storage stays
level.  The version just replaced is kept for readers that are still scanning
it.  A reader that needs a version for longer takes a lease on it, which every
session sees: a leased version stays until the lease is released or runs out.
Only versions that this process has written are ever removed;
``superseded_versions`` lists what earlier ones left behind.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Newest versions that stay without a lease: the current one and the one it replaced.
KEPT_VERSIONS = 2

#: A lease that is neither released nor renewed runs out after this time.
LEASE_SECONDS = 7 * 24 * 3600

#: Versions this process has written; it removes no others.
_written: set[str] = set()


def store_root(spark: SparkSession) -> str:
    """The shared folder for stored results.

    That is the checkpoint folder (``spark.checkpoint.dir``) or, where none is
    set, the warehouse, which a cluster shares as well.  Both outlive the
    session, so later sessions find what earlier ones stored.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_stored"
    return root.rstrip("/")


def store_path(spark: SparkSession, name: str, *identity: str) -> str:
    """Folder of the stored result ``name`` for the given identity.

    The identity names the sources and the definition of the result, so a
    changed definition never reads a copy stored under an older one.
    """
    digest = hashlib.sha1("\x1f".join(identity).encode()).hexdigest()[:16]
    return f"{store_root(spark)}/errorlens/{name}/{digest}"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Complete versions under ``folder``, oldest first."""
    fs, jvm = _filesystem(spark, folder)
    root = jvm.org.apache.hadoop.fs.Path(folder)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS")
        ):
            names.append(name)
    return [f"{folder}/{n}" for n in sorted(names)]


def new_version(folder: str) -> str:
    """A fresh, sortable version folder under ``folder``."""
    return f"{folder}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Lease:
    """A reader's hold on one stored version; use it in a ``with`` block or call ``release``."""

    def __init__(self, spark: SparkSession, version: str):
        self.spark, self.version = spark, version
        folder, name = version.rsplit("/", 1)
        self._marker = f"{folder}/_leases/{name}/{uuid.uuid4().hex}"
        self.renew()

    def renew(self) -> None:
        """Hold the version for another ``LEASE_SECONDS`` from now."""
        fs, jvm = _filesystem(self.spark, self._marker)
        fs.create(jvm.org.apache.hadoop.fs.Path(self._marker), True).close()

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.version)

    def release(self) -> None:
        fs, jvm = _filesystem(self.spark, self._marker)
        fs.delete(jvm.org.apache.hadoop.fs.Path(self._marker), False)

    def __enter__(self) -> "Lease":
        return self

    def __exit__(self, *error) -> None:
        self.release()


def lease_latest(spark: SparkSession, folder: str) -> Lease | None:
    """A lease on the newest complete version under ``folder``; None where there is none.

    The version is checked again once the lease exists, so a version that was
    being removed meanwhile is never handed out.
    """
    while versions := complete_versions(spark, folder):
        lease = Lease(spark, versions[-1])
        if lease.version in complete_versions(spark, folder):
            return lease
        lease.release()
    return None


def is_leased(spark: SparkSession, version: str) -> bool:
    """True while any session holds a lease on ``version`` that has not run out."""
    folder, name = version.rsplit("/", 1)
    fs, jvm = _filesystem(spark, version)
    leases = jvm.org.apache.hadoop.fs.Path(f"{folder}/_leases/{name}")
    since = (time.time() - LEASE_SECONDS) * 1000
    return fs.exists(leases) and any(s.getModificationTime() >= since for s in fs.listStatus(leases))


def superseded_versions(spark: SparkSession, folder: str, keep: int = KEPT_VERSIONS) -> list[str]:
    """Complete versions beyond the newest ``keep`` that no reader has leased, oldest first."""
    versions = complete_versions(spark, folder)
    return [v for v in versions[: max(0, len(versions) - keep)] if not is_leased(spark, v)]


def expire_versions(spark: SparkSession, folder: str, keep: int = KEPT_VERSIONS) -> list[str]:
    """Remove the superseded versions that this process has written; returns their paths.

    The version's ``_SUCCESS`` marker goes first, so no new reader takes it.  If
    a lease was taken just before, the marker is put back and the version stays.
    """
    removed = []
    for version in superseded_versions(spark, folder, keep):
        if version not in _written:
            continue
        fs, jvm = _filesystem(spark, version)
        marker = jvm.org.apache.hadoop.fs.Path(f"{version}/_SUCCESS")
        fs.delete(marker, False)
        if is_leased(spark, version):
            fs.create(marker, True).close()
            continue
        fs.delete(jvm.org.apache.hadoop.fs.Path(version), True)
        _written.discard(version)
        removed.append(version)
    return removed


def materialize_once(
    spark: SparkSession,
    folder: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    fmt: str = "parquet",
    schema=None,
) -> DataFrame:
    """Compute and store ``build()`` unless a stored copy exists; read the copy.

    Later calls read the stored copy without recomputing; ``refresh=True``
    recomputes and stores a new version that supersedes the old one, and
    expires the versions before that (see ``expire_versions``).  The copy is Parquet by default; ``fmt="csv"`` stores headed CSV text, which
    needs ``schema`` to read a stored copy back without a rebuild.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    versions = [] if refresh else complete_versions(spark, folder)
    if versions and (fmt == "parquet" or schema is not None):
        return _read(spark, versions[-1], fmt, schema)
    df = build()
    target = new_version(folder)
    writer = df.write
    if fmt == "csv":
        writer.option("header", True).csv(target)
    else:
        writer.parquet(target)
    _written.add(target)
    expire_versions(spark, folder)
    return _read(spark, target, fmt, df.schema)


def _read(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    if fmt == "csv":
        return spark.read.option("header", True).schema(schema).csv(path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder (a table written by Spark), False for one file."""
    fs, jvm = _filesystem(spark, path)
    return bool(fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(path)).isDirectory())
