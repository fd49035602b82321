"""Vectors as whole numbers: rows of equal width and compact blocks of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_vectors(vectors: DataFrame, vector_col: str, *keep: str) -> tuple[DataFrame, int]:
    """``x``, each component c as floor(256 * c), with the columns ``keep``; and the width of ``x``.

    Rows whose vector is null or holds a null or non-finite component are left
    out.  Shorter vectors are filled up with zeros; what is beyond a long counts
    as the nearest long.
    """
    bad = F.exists(vector_col, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.where(F.col(vector_col).isNotNull() & ~bad)
    width = usable.agg(F.max(F.size(vector_col))).first()[0] or 0
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda c: F.floor(c * SCALE))
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector_col))
    return usable.select(*keep, F.concat(whole, missing).alias("x")), width


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of an Arrow list column whose lists all have ``width`` numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def narrow(numbers: np.ndarray) -> tuple[str, bytes]:
    """The type of whole numbers that needs least room, and the numbers in it."""
    low, high = numbers.min(initial=0), numbers.max(initial=0)
    kind = next(k for k in ("<i1", "<i2", "<i4", "<i8") if np.iinfo(k).min <= low and high <= np.iinfo(k).max)
    return kind, numbers.astype(kind).tobytes()


def blocks_in(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """Matrices from rows that hold ``kind`` and ``x`` as :func:`narrow` gives them."""
    for batch in batches:
        for kind, data in zip(batch.column("kind").to_pylist(), batch.column("x")):
            yield np.frombuffer(data.as_buffer(), kind).reshape(-1, width)
