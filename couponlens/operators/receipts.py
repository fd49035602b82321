"""Typed offline rows: parsed dates, redemptions, receipts and labels.

The offline and scoring logs use SQL NULL for missing values.  A date is
valid only when it is eight digits forming a real calendar day; junk dates
become NULL and never raise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.functions import (
    days_between,
    month_period,
    parse_day,
    redemption_label,
    share_half_up,
)

PERIODS = ("early", "mid", "late")


def type_offline(df: DataFrame) -> DataFrame:
    """Every row, with ``received_on``/``used_on`` dates and ``bad_*`` flags."""
    return (df.withColumn("received_on", parse_day("date_received"))
            .withColumn("used_on", parse_day("date"))
            .withColumn("bad_received", F.col("date_received").isNotNull() & F.col("received_on").isNull())
            .withColumn("bad_used", F.col("date").isNotNull() & F.col("used_on").isNull()))


def type_scoring(df: DataFrame) -> DataFrame:
    """Every scoring row with a ``received_on`` date and a ``bad_received`` flag."""
    return (df.withColumn("received_on", parse_day("date_received"))
            .withColumn("bad_received", F.col("date_received").isNotNull() & F.col("received_on").isNull()))


def redeemed_rows(df: DataFrame) -> DataFrame:
    """Rows with a coupon used on a valid date (receipt date ignored), + ``used_on``."""
    return (df.where(F.col("coupon_id").isNotNull())
            .withColumn("used_on", parse_day("date"))
            .where(F.col("used_on").isNotNull()))


def received_rows(df: DataFrame) -> DataFrame:
    """Coupon receipts with a valid receipt date, + ``received_on`` (and ``used_on``)."""
    out = (df.where(F.col("coupon_id").isNotNull())
           .withColumn("received_on", parse_day("date_received"))
           .where(F.col("received_on").isNotNull()))
    if "date" in df.columns:
        out = out.withColumn("used_on", parse_day("date"))
    return out


def unscorable_rows(scoring: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Scoring rows that cannot be scored, with ``reason``: no_coupon, no_receipt_date
    or bad_receipt_date (first that applies).  ``keep`` names further columns to carry along."""
    reason = (F.when(F.col("coupon_id").isNull(), F.lit("no_coupon"))
              .when(F.col("date_received").isNull(), F.lit("no_receipt_date"))
              .when(parse_day("date_received").isNull(), F.lit("bad_receipt_date")))
    return (scoring.select("user_id", "merchant_id", "coupon_id", "date_received", *keep)
            .withColumn("reason", reason).where(F.col("reason").isNotNull()))


def with_labels(receipts: DataFrame) -> DataFrame:
    """Adds ``days_to_use`` and the 15-day ``label`` to received rows."""
    return (receipts.withColumn("days_to_use", days_between("used_on", "received_on"))
            .withColumn("label", redemption_label("received_on", "used_on")))


def with_use_period(redeemed: DataFrame) -> DataFrame:
    """Adds ``period``: early, mid or late third of the month of use."""
    return redeemed.withColumn("period", month_period("used_on"))


def period_counts(redeemed: DataFrame, keys: tuple[str, ...] = ("coupon_id",)) -> DataFrame:
    """``keys, early, mid, late, total`` from redeemed rows, in one aggregation."""
    day = F.dayofmonth("used_on")
    return (redeemed.groupBy(*keys).agg(
        F.count_if(day <= 10).alias("early"),
        F.count_if((day > 10) & (day <= 20)).alias("mid"),
        F.count_if(day > 20).alias("late"),
    ).withColumn("total", (F.col("early") + F.col("mid") + F.col("late")).cast("long")))


def period_shares(counts: DataFrame, keys: tuple[str, ...] = ("coupon_id",)) -> DataFrame:
    """Each period's share of the total, rounded half up to 3 decimals on its own."""
    return counts.where(F.col("total") > 0).select(
        *keys, *[share_half_up(p, "total").alias(f"{p}_prob") for p in PERIODS])
