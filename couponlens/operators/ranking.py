"""Sorts and top-k reports.

Ties are always broken by the id, ascending, so reports are reproducible.
A top-k is ``orderBy().limit(k)``, which Spark runs as a per-task top-k
followed by a merge of at most ``k`` rows per task; the rank is numbered on
those ``k`` rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_text(name: str) -> Column:
    """Sort key of an id in text order (``10`` before ``9``)."""
    return F.col(name).cast("string")


def sort_by_measure(df: DataFrame, measure: str, key: str, key_as_text: bool = False) -> DataFrame:
    """Global sort on a measure, largest first, then the key ascending."""
    k = as_text(key) if key_as_text else F.col(key)
    return df.orderBy(F.col(measure).desc(), k.asc())


def sort_by_id(df: DataFrame, key: str) -> DataFrame:
    """Global sort on the key as text, ascending."""
    return df.orderBy(as_text(key).asc())


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k in front."""
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *df.columns)
