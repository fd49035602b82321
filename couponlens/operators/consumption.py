"""Consumption classes and redemption counts of the online and offline logs.

A log row is *negative* when a coupon was received but not used, *normal*
when a purchase was made without a coupon, *positive* when a coupon was
used and *other* when neither field is present.  How late the use is does
not matter here (the model's 15-day label lives in :mod:`.receipts`).

All counts are conditional aggregates over one ``groupBy``: Spark does a
partial aggregation in every task before the shuffle, so a merchant or
coupon holding a third of all rows costs one partial row per task, not a
hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.functions import consumption_class, is_present, share_half_up

CLASSES = ("negative", "normal", "positive")


def _presence(null_token: bool):
    return (is_present("coupon_id", null_token), is_present("date", null_token))


def with_consumption_class(df: DataFrame, null_token: bool = True) -> DataFrame:
    """Adds ``sample_type``: negative, normal, positive or other."""
    coupon, used = _presence(null_token)
    return df.withColumn("sample_type", consumption_class(coupon, used))


def filter_redeemed(df: DataFrame, null_token: bool = True) -> DataFrame:
    """Rows with both a coupon and a use date, however late or junk the date."""
    coupon, used = _presence(null_token)
    return df.where(coupon & used)


def filter_classified(df: DataFrame, null_token: bool = True) -> DataFrame:
    """Rows with a coupon, a use date, or both (drops class ``other``)."""
    coupon, used = _presence(null_token)
    return df.where(coupon | used)


def count_by_coupon(df: DataFrame) -> DataFrame:
    """``(coupon_id, uses)``: rows per coupon text, repeats counted."""
    return df.groupBy("coupon_id").agg(F.count(F.lit(1)).alias("uses"))


def coupon_usage(df: DataFrame, null_token: bool = True) -> DataFrame:
    """Redemptions per coupon: rows with a coupon and a use date, counted."""
    return count_by_coupon(filter_redeemed(df.select("coupon_id", "date"), null_token))


def class_counts(df: DataFrame, keys: Sequence[str], null_token: bool = True,
                 extra: Sequence = ()) -> DataFrame:
    """Negative, normal and positive row counts per ``keys`` in one aggregation.

    Rows of class ``other`` are filtered out first, so a key with only such
    rows is absent.  ``extra`` adds further aggregate columns.
    """
    coupon, used = _presence(null_token)
    staged = filter_classified(df, null_token).select(
        *keys, coupon.alias("_coupon"), used.alias("_used"), *[c for c in df.columns
                                                             if c not in keys])
    return staged.groupBy(*keys).agg(
        F.count_if(F.col("_coupon") & ~F.col("_used")).alias("negative"),
        F.count_if(~F.col("_coupon") & F.col("_used")).alias("normal"),
        F.count_if(F.col("_coupon") & F.col("_used")).alias("positive"),
        *extra,
    )


def merchant_consumption(df: DataFrame, null_token: bool = True) -> DataFrame:
    """``(merchant_id, negative, normal, positive)`` per merchant."""
    return class_counts(df.select("merchant_id", "coupon_id", "date"), ["merchant_id"], null_token)


def merchant_class_counts(df: DataFrame, null_token: bool = True) -> DataFrame:
    """Long form ``(merchant_id, sample_type, n)`` of the merchant counts."""
    classified = with_consumption_class(df.select("merchant_id", "coupon_id", "date"), null_token)
    return (classified.where(F.col("sample_type") != "other")
            .groupBy("merchant_id", "sample_type").agg(F.count(F.lit(1)).alias("n")))


def widen_class_counts(counts: DataFrame, key: str = "merchant_id") -> DataFrame:
    """One row per key from long-form counts; an absent class is 0."""
    return counts.groupBy(key).agg(*[
        F.sum(F.when(F.col("sample_type") == c, F.col("n")).otherwise(F.lit(0))).cast("long").alias(c)
        for c in CLASSES])


def with_positive_ratio(table: DataFrame) -> DataFrame:
    """Adds ``total`` and ``positive_ratio`` (rounded half up to 3 decimals).

    Keeps rows whose total is above zero; there is no minimum volume and the
    total includes purchases without a coupon.
    """
    total = F.col("negative") + F.col("normal") + F.col("positive")
    return (table.withColumn("total", total.cast("long"))
            .where(F.col("total") > 0)
            .withColumn("positive_ratio", share_half_up("positive", "total")))
