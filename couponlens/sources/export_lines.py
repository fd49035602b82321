"""Raw online export text: reading, parsing and quarantining lines.

An online export file is comma-separated text with the header
``User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date``,
no quoting, and the text ``null`` for a missing field.  Exports are dirty:
headers repeat mid-file, lines may be blank, short (six fields, or an empty
last field), carry extra trailing fields, end in a carriage return, or run
two records together.

The rules, applied to one line at a time with built-in expressions:

* one trailing carriage return is part of the line break and is removed;
* every line equal to the header is dropped, wherever it occurs;
* the line is split on every comma; trailing empty fields do not count and
  a line with fewer than seven remaining fields is dropped;
* fields after the seventh are ignored, ``null`` becomes NULL and an empty
  interior field stays ``''``.

:func:`parse_lines` keeps the good lines and :func:`reject_lines` reports
the dropped ones with a reason, so every line lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from couponlens.functions import NULL_TOKEN
from couponlens.schemas import ONLINE_FIELDS, ONLINE_HEADER
from couponlens.session import checkpoint_root

MIN_FIELDS = len(ONLINE_FIELDS)


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def field_count(line: Column) -> Column:
    """Number of comma-separated fields once trailing empty fields are removed."""
    return F.size(F.split(F.rtrim(line, F.lit(",")), ","))


def _reason(line: Column, header: str) -> Column:
    return (
        F.when(line == F.lit(header), F.lit("header"))
        .when(line.rlike(r"^\s*\z"), F.lit("blank"))
        .when(field_count(line) < MIN_FIELDS, F.lit("short"))
    )


def parse_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                header: str = ONLINE_HEADER) -> DataFrame:
    """Good export lines split into the seven online fields, all text.

    ``keep`` names columns copied in front of the fields, such as the file
    name and line number.  Repeated lines each give a row.
    """
    clean = strip_carriage_return(F.col(line_col))
    staged = lines.select(*keep, clean.alias("_line")).where(_reason(F.col("_line"), header).isNull())
    fields = F.split(F.col("_line"), ",")
    return staged.select(
        *keep,
        *[F.when(F.get(fields, i) != F.lit(NULL_TOKEN), F.get(fields, i)).alias(name)
          for i, name in enumerate(ONLINE_FIELDS)],
    )


def reject_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                 header: str = ONLINE_HEADER) -> DataFrame:
    """Dropped export lines with ``reason`` header, blank or short."""
    clean = strip_carriage_return(F.col(line_col))
    return (
        lines.select(*keep, clean.alias("line"))
        .withColumn("reason", _reason(F.col("line"), header))
        .where(F.col("reason").isNotNull())
        .select(*keep, "reason", "line")
    )


def tag_splits(text: DataFrame) -> DataFrame:
    """Rows of Spark's text source tagged with the file and the start of the split read.

    Gives ``(_path, _split, line)``; :func:`number_lines` turns it into
    numbered lines.  Works on batch and streaming text sources alike.
    """
    return text.select(F.col("_metadata.file_path").alias("_path"),
                       F.col("_metadata.file_block_start").alias("_split"),
                       F.col("value").alias("line"))


def number_lines(tagged: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` of split-tagged text rows, line numbers from 1.

    Files are read in splits, in parallel, so no file passes whole through
    one task.  A task reads its splits in file order, so a row id that
    increases within the task orders the lines of each split.  One pass
    counts the lines of every split; a running total over the splits of
    each file (a window over one file's splits, a few hundred rows at most)
    gives each split's first line number.  That per-split table is written
    to the checkpoint folder and joined back to the lines.  Both passes read the same listed files in
    the same splits, so the row ids agree.  Must not be applied to a
    streaming DataFrame; use it on each micro-batch.
    """
    spark = tagged.sparkSession
    rows = tagged.withColumn("_row", F.monotonically_increasing_id())
    splits = rows.groupBy("_path", "_split").agg(F.min("_row").alias("_first"),
                                                 F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    checkpoint_root(spark)
    shifts = splits.select(
        "_path", "_split",
        (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    ).checkpoint(eager=True)
    joined = rows.join(shifts, ["_path", "_split"])
    return joined.select(file_name_of(F.col("_path")).alias("file_name"),
                         (F.col("_row") + F.col("_shift") + 1).alias("line_no"), "line")


def file_name_of(path: Column) -> Column:
    """Export file name of a landed file.

    Exports may land as plain files, or as folders ``file_name=<name>``
    holding the text; the folder name wins when present.
    """
    folder = F.regexp_extract(path, r"file_name=([^/]*)/[^/]*$", 1)
    base = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.url_decode(F.when(folder != F.lit(""), folder).otherwise(base))


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Split-tagged lines of every export file under ``path``, for :func:`number_lines`.

    Lines break at ``\\n`` only, so a carriage return stays in the line for
    the parser to judge.
    """
    return tag_splits(spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
                      .text(path))


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines ``(file_name, line_no, line)`` of every export file under ``path``."""
    return number_lines(read_export_text(spark, path))


def read_online_text(spark: SparkSession, path: str, header: str = ONLINE_HEADER) -> DataFrame:
    """The online log read from export text files, without line numbers.

    Splittable line-by-line reading for the standalone jobs; fields are text
    and ``null`` becomes NULL.
    """
    return parse_lines(spark.read.option("lineSep", "\n").text(path), line_col="value",
                       header=header)
