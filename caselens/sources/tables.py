"""Stored tables that are replaced whole, audited, and queried with SQL.

A stored table is a folder of immutable versions::

    <target>/_versions/<version>/part-*.parquet   data of one complete write
    <target>/_commits/<version>                    empty marker, made after the write

Readers take the newest version that has a commit marker. A run that stops midway
leaves a version without a marker, which no reader ever sees, so a partly written
table is never exposed and a rerun replaces the table whole instead of appending to
it. Creating a marker is a single atomic file creation on HDFS, object stores and
local disks alike. Old versions stay in place for readers that are still using
them; nothing here deletes data it did not write in the same call.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "_versions"
COMMITS = "_commits"


class TableNotFoundError(FileNotFoundError):
    """No committed version of a stored table exists."""


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def _files(spark: SparkSession, path: str) -> DataFrame:
    """path, length and modificationTime of every data file below ``path``, from one listing;
    the files' contents are not read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select(
        "path", "length", "modificationTime")


def _new_version() -> str:
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:12]}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created itself in the same run."""
    fs, p = _hadoop(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Committed version names of a stored table, oldest first."""
    fs, commits = _hadoop(spark, f"{target.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(commits) if s.isFile())


def current_path(spark: SparkSession, target: str) -> str:
    versions = committed_versions(spark, target)
    if not versions:
        raise TableNotFoundError(f"no committed table at {target}")
    return f"{target.rstrip('/')}/{VERSIONS}/{versions[-1]}"


def table_exists(spark: SparkSession, target: str) -> bool:
    return bool(committed_versions(spark, target))


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a stored table; fails when none was ever committed."""
    return spark.read.parquet(current_path(spark, target))


def replace_table(df: DataFrame, target: str) -> str:
    """Write ``df`` as the new current version of the table at ``target``.

    The write goes to a fresh version folder; the commit marker is created only after
    the write has finished, so readers switch from the old table to the new one at
    once. If the write fails, the partial version this call made is removed and the
    error is raised. Returns the version path.
    """
    spark = df.sparkSession
    version = _new_version()
    base = target.rstrip("/")
    data = f"{base}/{VERSIONS}/{version}"
    try:
        df.write.mode("errorifexists").parquet(data)
    except Exception:
        fs, p = _hadoop(spark, data)
        if fs.exists(p):
            fs.delete(p, True)
        raise
    fs, marker = _hadoop(spark, f"{base}/{COMMITS}/{version}")
    fs.create(marker, False).close()
    return data


def write_version(parts: Mapping[str, DataFrame], target: str) -> str:
    """Write several frames as one new version of the table at ``target``, each in a folder of
    its own. They become visible together, with the commit marker. If a write fails, what this
    call wrote is removed and the error is raised."""
    spark = next(iter(parts.values())).sparkSession
    base, version = target.rstrip("/"), _new_version()
    data = f"{base}/{VERSIONS}/{version}"
    try:
        for name, df in parts.items():
            df.write.parquet(f"{data}/{name}")
    except Exception:
        remove_own(spark, data)
        raise
    fs, marker = _hadoop(spark, f"{base}/{COMMITS}/{version}")
    fs.create(marker, False).close()
    return version


def source_fingerprint(spark: SparkSession, source: str) -> str:
    """Digest of the files at ``source`` (path, size, modification time): it changes whenever
    a file is added, removed or rewritten."""
    of_file = F.xxhash64("path", "length", "modificationTime")
    r = _files(spark, source).agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("size"),
                                  F.coalesce(F.bit_xor(of_file), F.lit(0)).alias("h")).first()
    return f"{r.n}-{r.size}-{r.h & (1 << 64) - 1:016x}"


def record_source(spark: SparkSession, target: str, version_path: str, fingerprint: str) -> None:
    """Note that the version of ``target`` at ``version_path`` was built from ``fingerprint``."""
    version = version_path.rsplit("/", 1)[-1]
    fs, marker = _hadoop(spark, f"{target.rstrip('/')}/_sources/{fingerprint}-{version}")
    fs.create(marker, False).close()


def built_from(spark: SparkSession, target: str, fingerprint: str) -> bool:
    """True when the current version of ``target`` was built from ``fingerprint``."""
    if not table_exists(spark, target):
        return False
    version = current_path(spark, target).rsplit("/", 1)[-1]
    fs, marker = _hadoop(spark, f"{target.rstrip('/')}/_sources/{fingerprint}-{version}")
    return bool(fs.exists(marker))


def load_audit(spark: SparkSession, path: str) -> DataFrame:
    """One row: rows, columns and bytes of the table stored at ``path``. Every data file
    counts once towards the bytes, also one without rows."""
    df = spark.read.parquet(path)
    parts = df.agg(F.count(F.lit(1)).alias("rows"), F.lit(0).cast("bigint").alias("bytes")).union(
        _files(spark, path).agg(F.lit(0).cast("bigint"), F.sum("length")))
    return parts.agg(F.sum("rows").alias("rows"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns"), "bytes")


def sql_over_table(spark: SparkSession, tables: Mapping[str, DataFrame | str], query: str,
                   args: Mapping[str, object] | Sequence[object] | None = None) -> DataFrame:
    """Expose frames (or stored tables, given by their location) under names and run
    SQL over them. ``args`` binds named (``:name``) or positional (``?``) parameters,
    so values never need to be spliced into the SQL text."""
    for name, source in tables.items():
        frame = read_table(spark, source) if isinstance(source, str) else source
        frame.createOrReplaceTempView(name)
    return spark.sql(query, args=args) if args is not None else spark.sql(query)
