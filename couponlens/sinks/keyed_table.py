"""A keyed result table that is updated in place, batch by batch, exactly once.

Layout under the table folder::

    data/v=<version>/   one Parquet snapshot per committed version
    log/                one row per commit: (version, batch_id)

A merge reads the newest committed snapshot, combines it with the batch and
writes the next version; only then is the commit row appended to the log.
A reader sees the newest version named in the log, so a merge that dies
half-way leaves no trace that counts, and its retry simply writes that
version again.  A batch id already in the log is skipped, which makes a
repeated merge a no-op.

:func:`add_counts` adds count columns by key; a new key is inserted.  It is
one shuffle of snapshot plus batch; nothing passes through the driver except
the version number.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "version INT, batch_id STRING"


def _log_path(path: str) -> str:
    return os.path.join(path, "log")


def _version_path(path: str, version: int) -> str:
    return os.path.join(path, "data", f"v={version:06d}")


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(path))
    except AnalysisException:
        return None


def current_version(spark: SparkSession, path: str) -> int:
    """Newest committed version, 0 when nothing was committed yet."""
    log = _log(spark, path)
    if log is None:
        return 0
    return log.agg(F.max("version")).first()[0] or 0


def is_merged(spark: SparkSession, path: str, batch_id: str) -> bool:
    """Whether ``batch_id`` was already committed to the table."""
    log = _log(spark, path)
    return log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed snapshot."""
    version = current_version(spark, path)
    if version == 0:
        raise FileNotFoundError(f"no committed version in {path}")
    return spark.read.parquet(_version_path(path, version))


def _commit(spark: SparkSession, path: str, rows: DataFrame, batch_id: str) -> int:
    version = current_version(spark, path) + 1
    rows.write.mode("overwrite").parquet(_version_path(path, version))
    record = spark.createDataFrame([(version, batch_id)], LOG_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(_log_path(path))
    return version


def add_counts(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
               batch_id: str) -> bool:
    """Adds the batch's count columns into the table by ``keys``.

    Returns False, changing nothing, when ``batch_id`` was merged before.
    Counts are summed after a union, so the shuffle carries at most one
    partial row per key and task however skewed the keys are.
    """
    if is_merged(spark, path, batch_id):
        return False
    counts = [c for c in batch.columns if c not in keys]
    merged = batch
    if current_version(spark, path) > 0:
        merged = read_table(spark, path).select(*batch.columns).unionByName(batch)
    summed = merged.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    _commit(spark, path, summed, batch_id)
    return True
