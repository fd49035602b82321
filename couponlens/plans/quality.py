"""Data-quality report and quarantine of the three coupon logs.

For every column of every log: the row count, missing values, present
values that break the column's rule, and the number of repeated rows
(rows minus distinct rows).  Rules:

* dates: eight digits forming a real calendar day ``yyyyMMdd``;
* distance: a finite decimal number;
* discount_rate: ``a:b`` with decimal numbers and ``a > 0``, or one finite
  decimal number (the online log also allows ``fixed``);
* white space around the numbers of both is allowed;
* coupon_id: decimal digits only (the online log also allows ``fixed``);
* ids and action: never bad.

Missing is SQL NULL, and in the online log also the text ``null``.  Each log
costs one scan for all column counts and one for the distinct rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from couponlens.functions import DECIMAL_PATTERN, is_missing, parse_day
from couponlens.sources.tables import read_offline_log, read_online_log, read_scoring_log

_NUMBER = r"^\s*" + DECIMAL_PATTERN + r"\s*\z"
_PAIR = r"^\s*(" + DECIMAL_PATTERN + r")\s*:\s*(" + DECIMAL_PATTERN + r")\s*\z"


def _valid_discount(c: Column, allow_fixed: bool) -> Column:
    first = F.regexp_extract(c, _PAIR, 1).try_cast("double")
    ok = (c.rlike(_PAIR) & (first > 0)) | c.rlike(_NUMBER)
    return ok | (c == "fixed") if allow_fixed else ok


def _valid_coupon(c: Column, allow_fixed: bool) -> Column:
    ok = c.rlike(r"^[0-9]+\z")
    return ok | (c == "fixed") if allow_fixed else ok


def column_rule(name: str, online: bool) -> Column | None:
    """Predicate a present value of column ``name`` must satisfy; None if any value is fine."""
    c = F.col(name)
    if name in ("date", "date_received"):
        return parse_day(c).isNotNull()
    if name == "distance":
        return c.rlike(_NUMBER)
    if name == "discount_rate":
        return _valid_discount(c, allow_fixed=online)
    if name == "coupon_id":
        return _valid_coupon(c, allow_fixed=online)
    return None


def _bad(name: str, online: bool) -> Column:
    rule = column_rule(name, online)
    if rule is None:
        return F.lit(False)
    return ~is_missing(name, null_token=online) & ~F.coalesce(rule, F.lit(False))


def _missing(df: DataFrame, name: str, online: bool) -> Column:
    """Missing value test; the ``null`` token only applies to text columns."""
    text = isinstance(df.schema[name].dataType, StringType)
    return is_missing(name, null_token=online and text)


def table_report(df: DataFrame, table_name: str, online: bool) -> DataFrame:
    """Long-form ``(table_name, column_name, rows, missing, bad, repeated_rows)``.

    One scan counts everything but repeated rows without moving a row; for
    those only a 128-bit digest of each row is shuffled.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"), F.lit(0).cast("long").alias("distinct_rows"),
        *[F.count_if(_missing(df, c, online)).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.count_if(_bad(c, online)).alias(f"b_{i}") for i, c in enumerate(cols)])
    # a hash passes over NULL, so which values are NULL is hashed with them
    values = [x for c in cols for x in (F.col(c).isNull(), F.col(c))]
    digests = df.select(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *values).alias("b")).distinct()
    distinct = digests.agg(F.count(F.lit(1)).alias("distinct_rows"))
    both = counts.unionByName(distinct, allowMissingColumns=True)
    counts = both.agg(*[F.sum(c).alias(c) for c in counts.columns])
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").cast("long").alias("missing"),
                 F.col(f"b_{i}").cast("long").alias("bad")) for i, c in enumerate(cols)]))
    return counts.select(
        F.lit(table_name).alias("table_name"), per_column.alias("c"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
    ).select("table_name", "c.column_name", "rows", "c.missing", "c.bad", "repeated_rows")


def bad_rows(df: DataFrame, online: bool) -> DataFrame:
    """Rows with at least one bad value, with ``bad_columns`` naming them."""
    flags = [F.when(_bad(c, online), F.lit(c)) for c in df.columns]
    named = df.withColumn("bad_columns", F.array_compact(F.array(*flags)))
    return named.where(F.size("bad_columns") > 0)


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Report over online_log, offline_log and scoring_log."""
    return (table_report(read_online_log(spark, root), "online_log", online=True)
            .unionByName(table_report(read_offline_log(spark, root), "offline_log", online=False))
            .unionByName(table_report(read_scoring_log(spark, root), "scoring_log", online=False)))
