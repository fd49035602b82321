"""Streaming readers of landing folders.

Log files land as Parquet (or CSV with a header) with the log's fixed
schema; export files land as raw text.  New files are picked up on each
trigger, and the checkpoint records which files every micro-batch read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from couponlens.sources.export_lines import tag_splits

# Files read per micro-batch; bounds a batch's size when a backlog lands.
MAX_FILES_PER_TRIGGER = 64


def log_stream(spark: SparkSession, landing: str, schema: StructType, fmt: str = "parquet",
               max_files: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Rows of the log files landing under ``landing`` (a folder or glob).

    Without ``max_files`` a micro-batch takes all files that have landed.

    CSV files have a header and their columns in the schema's order; all are
    read as text, so an id that is no number stays.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files) if max_files else spark.readStream
    if fmt == "csv":
        text = StructType([StructField(name, StringType()) for name in schema.names])
        return reader.schema(text).option("header", True).option("nullValue", "null").csv(landing)
    return reader.schema(schema).format(fmt).load(landing)


def export_file_stream(spark: SparkSession, landing: str,
                       max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Split-tagged lines of raw export files as they land.

    Files are read in splits like any text source, breaking lines at
    ``\\n`` only; each micro-batch numbers its lines with
    :func:`couponlens.sources.export_lines.number_lines`.  A file is always
    read within a single micro-batch.
    """
    return tag_splits(spark.readStream.option("lineSep", "\n")
                      .option("maxFilesPerTrigger", max_files).text(landing))
