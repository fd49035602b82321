"""CSV readers for the offline (in-shop) and scoring logs.

Both are comma-separated with a header and the null token ``null``; columns
are matched by name and all read as text, so junk never fails the read and
the typing rules of :mod:`couponlens.functions` decide what is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.schemas import OFFLINE_FIELDS, SCORING_FIELDS, SOURCE_NAMES


def _read_csv(spark: SparkSession, path: str, fields: tuple[str, ...]) -> DataFrame:
    raw = (spark.read.option("header", True).option("nullValue", "null")
           .option("inferSchema", False).csv(path))
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for name in fields:
        source = by_lower.get(SOURCE_NAMES[name].lower(), by_lower.get(name))
        if source is None:
            raise ValueError(f"column {SOURCE_NAMES[name]} is missing from {path}")
        cols.append(F.col(f"`{source}`").alias(name))
    return raw.select(*cols)


def read_offline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Offline log: user, merchant, coupon, discount, distance and both dates."""
    return _read_csv(spark, path, OFFLINE_FIELDS)


def read_scoring_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scoring log: like the offline log without the use date."""
    return _read_csv(spark, path, SCORING_FIELDS)
