"""A keyed result that a stream keeps current by writing only the rows it changed.

Every micro-batch writes its changed rows to a folder of its own, in overwrite
mode, so a batch that runs again after a stop replaces what it wrote before.
Readers take the newest row of each key.  From time to time the rows still valid
are gathered in one folder, and readers skip the batches before it; those folders
may then be deleted, which is left to whoever keeps the table.

The folders belong to one checkpoint:
batch numbers start again with a new one, which would replace rows of the old,
so a new checkpoint needs a new table folder and is refused on a used one.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"
QUERY_PROPERTY = "sql.streaming.queryId"
#: Folders of gathered rows, and the batch numbers that those finished stand before.
GATHERED, FINISHED, BEFORE = "_gathered", "_finished", "before"


def claim(spark: SparkSession, path: str) -> None:
    """Ties the folder to the running streaming query, or fails if it has another one's rows."""
    query = spark.sparkContext.getLocalProperty(QUERY_PROPERTY) or "batch"
    owner_path = os.path.join(path, "_owner")
    try:
        owner = spark.read.schema("query STRING").parquet(owner_path).first()
    except AnalysisException:
        owner = None
    if owner is None:
        spark.createDataFrame([(query,)], "query STRING").coalesce(1).write.mode("overwrite").parquet(owner_path)
    elif owner.query != query:
        raise ValueError(f"{path} belongs to another checkpoint; give a new checkpoint a new folder")


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Writes a micro-batch to its own folder, replacing an earlier try."""
    rows.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH}={batch_id}"))


def last_gathered(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """The batch number before which rows were last gathered; only numbers under ``below`` count."""
    try:
        finished = spark.read.schema(f"{BEFORE} INT").parquet(os.path.join(path, FINISHED))
    except AnalysisException:
        return None
    return finished.where(F.lit(True) if below is None else F.col(BEFORE) < below).agg(F.max(BEFORE)).first()[0]


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], below: int | None = None) -> DataFrame:
    """The newest row of each key, of all batches or those numbered under ``below``."""
    changes = spark.read.parquet(path)
    if below is not None:
        changes = changes.where(F.col(BATCH) < below)
    start = last_gathered(spark, path, below)
    if start is not None:
        gathered = spark.read.parquet(os.path.join(path, GATHERED, f"{BEFORE}={start}"))
        changes = changes.where(F.col(BATCH) >= start).unionByName(gathered.withColumn(BATCH, F.lit(start - 1)))
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
    return newest.select(*keys, "_row.*")


def gather(spark: SparkSession, path: str, keys: Sequence[str], before: int) -> None:
    """Writes the newest row of each key of the batches before ``before`` to one folder.

    Readers use it once it is complete.  Gathering again after a stop replaces what was not completed.
    """
    if last_gathered(spark, path) == before:
        return
    read_latest(spark, path, keys, before).write.mode("overwrite").parquet(
        os.path.join(path, GATHERED, f"{BEFORE}={before}"))
    spark.createDataFrame([(before,)], f"{BEFORE} INT").coalesce(1).write.mode("append").parquet(
        os.path.join(path, FINISHED))
