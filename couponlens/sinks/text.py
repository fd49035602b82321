"""Text outputs of the standalone jobs.

* :func:`write_tsv` writes tab-joined lines with no header, one file per
  partition, and refuses an existing folder.  Written from a globally
  sorted DataFrame, the part files are in order (Spark range-partitions the
  sort, so part ``i`` holds keys before part ``i + 1``).
* :func:`write_report` overwrites a space-separated report without header.
* :func:`write_predictions` overwrites a comma-separated file with header.

The one-file options exist because downstream consumers of the original
jobs expect a single file.  A single file means a single writer task; for
tables that grow with the data pass ``single_file=False``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.functions import NULL_TOKEN

#: Quotes are doubled and white space stays, so that any id comes back as it was.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _as_text(df: DataFrame, sep: str) -> DataFrame:
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)) for c in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def write_tsv(df: DataFrame, path: str) -> None:
    """Tab-separated lines, no header; fails when ``path`` exists."""
    _as_text(df, "\t").write.mode("errorifexists").text(path)


def write_report(df: DataFrame, path: str, order: Sequence[Column], single_file: bool = True) -> None:
    """Space-separated lines without header in the given order, replacing ``path``.

    One file is sorted by its writer, so its order does not depend on how the
    rows reach it; several files are in order from part to part.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order) if single_file else df.orderBy(*order)
    _as_text(ordered, " ").write.mode("overwrite").text(path)


def write_predictions(df: DataFrame, path: str, header: Sequence[str] | None = None,
                      single_file: bool = True) -> None:
    """Comma-separated file with a header line, replacing ``path``.

    ``header`` renames the columns in the written header.  For one file the
    rows are shuffled into one writer (``repartition(1)``), so the scoring
    before it stays parallel.
    """
    out = df
    if header is not None:
        out = out.toDF(*header)
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The records of a prediction file; all columns are text but for ``use_prob``."""
    # a null marker that no id has, so that a quoted empty id is not taken for a missing one
    records = spark.read.options(**CSV_FORMAT, multiLine=True, nullValue="\0").csv(path)
    return records.withColumns({c: F.col(c).cast("double") for c in records.columns if c == "use_prob"})
