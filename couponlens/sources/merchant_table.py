"""Reader of the merchant consumption table as saved text.

The table is handed between jobs as text lines
``merchant_id negative normal positive`` separated by runs of tabs or
spaces.  Blank lines are skipped and lines are trimmed.  A line with fewer
than four fields or a count that is not a 64-bit integer fails the job
instead of being skipped, so a damaged hand-off never goes unnoticed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_merchant_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``(merchant_id, negative, normal, positive)`` from whitespace text lines."""
    fields = F.regexp_extract_all(F.col(line_col), F.lit(r"\S+"), 0)
    staged = lines.select(fields.alias("f")).where(F.size("f") > 0)
    bad = F.size("f") < 4
    for i in (1, 2, 3):
        bad = bad | ~F.get("f", i).rlike(r"^[+-]?[0-9]{1,19}$") | F.get("f", i).try_cast("long").isNull()
    checked = F.when(bad, F.raise_error(F.concat(
        F.lit("malformed merchant table line: "), F.array_join("f", " ")))).otherwise(F.lit(True))
    return staged.where(checked).select(
        F.get("f", 0).alias("merchant_id"),
        F.get("f", 1).cast("long").alias("negative"),
        F.get("f", 2).cast("long").alias("normal"),
        F.get("f", 3).cast("long").alias("positive"),
    )


def read_merchant_table(spark: SparkSession, path: str) -> DataFrame:
    """The merchant table from a folder (or file) of whitespace-separated text."""
    return parse_merchant_lines(spark.read.text(path))
