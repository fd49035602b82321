"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.session import scratch_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared scratch folder and read back.

    Later steps then read a table that every executor can reach instead of
    repeating the work, also after an executor is lost.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, rejected: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` but for the rejected ids; rows without an id stay.

    Each row is carried as one value, so its columns may have any names.
    """
    gone = rejected.select(F.col(id_col).alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return rows.join(gone, F.col("id") == F.col("gone"), "left_anti").select("row.*")


def in_slices(rows: Iterable[tuple], schema: pa.Schema, max_bytes: int = 16 << 20,
              size=lambda row: 64) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``max_bytes`` by the given row size."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= max_bytes:
            yield batch_of(held, schema)
            held, total = [], 0
    if held:
        yield batch_of(held, schema)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """One Arrow batch of row tuples."""
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(zip(*rows), schema.types)], schema=schema)
