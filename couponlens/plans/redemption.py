"""When and how surely coupons are redeemed in shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.functions import blank_to_null, days_between, discount_paid_fraction, parse_day
from couponlens.model.features import redemption_features
from couponlens.operators.asof import latest_before
from couponlens.operators.calendars import daily_counts, unusual_days
from couponlens.operators.intervals import rate_intervals
from couponlens.operators.receipts import received_rows
from couponlens.operators.survival import unused_share
from couponlens.sources.tables import read_offline_log, read_online_log


def redemption_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of coupons still unused by day since receipt, per discount.

    A receipt without a use counts as unused until the last day of the log, so recent
    receipts do not make coupons look less used than they are.
    """
    log = read_offline_log(spark, root)
    last = log.agg(F.greatest(F.max(parse_day("date_received")), F.max(parse_day("date"))).alias("last"))
    delay = days_between("used_on", "received_on")
    is_used = F.coalesce(delay >= 0, F.lit(False))
    receipts = received_rows(log).crossJoin(F.broadcast(last)).select(  # one row with the last day
        discount_paid_fraction("discount_rate").alias("discount_rate"), is_used.alias("is_used"),
        F.when(is_used, delay).otherwise(days_between("last", "received_on")).alias("day"))
    return unused_share(receipts, ["discount_rate"])


def redemption_rate_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each discount's 15-day redemption rate with a 95% interval.

    Receipts of one customer resemble each other, so whole customers are resampled.
    """
    found = rate_intervals(redemption_features(read_offline_log(spark, root)), "discount_rate", "user_id", "label")
    return found.withColumnsRenamed({"rows": "receipts", "clusters": "users"})


def last_purchase_before_receipt(spark: SparkSession, root: str) -> DataFrame:
    """Every shop coupon receipt with the customer's last purchase on an earlier day, online or in a shop.

    Of several purchases on that day one in a shop comes first, then the smallest merchant, then
    one without coupon, then the smallest coupon.
    """
    offline, online = read_offline_log(spark, root), read_online_log(spark, root)

    def purchases(log: DataFrame, source: int, coupon) -> DataFrame:
        event = F.struct(F.lit(source).alias("source"), "merchant_id", coupon.alias("coupon_id"), parse_day("date").alias("on"))
        return log.select("user_id", event.alias("event")).where("event.on is not null").select(
            "user_id", F.col("event.on").alias("day"), "event")

    events = purchases(offline, 0, F.col("coupon_id")).union(purchases(online, 1, blank_to_null("coupon_id")))
    receipts = received_rows(offline).select("user_id", "merchant_id", "coupon_id", "received_on")
    return latest_before(receipts, events, "user_id", "received_on").select(
        "user_id", "merchant_id", "coupon_id", "received_on",
        F.when(F.col("latest.source") == 0, "shop").when(F.col("latest.source") == 1, "online").alias("last_source"),
        F.col("latest.on").alias("last_on"), F.col("latest.merchant_id").alias("last_merchant_id"),
        F.col("latest.coupon_id").alias("last_coupon_id"), days_between("received_on", "latest.on").alias("days_before"))


def unusual_redemption_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a shop's redemptions depart from its usual level for that weekday."""
    used = read_offline_log(spark, root).select("merchant_id", "coupon_id", parse_day("date").alias("used_on"))
    counts = daily_counts(used.where("used_on is not null"), "merchant_id", "used_on", F.col("coupon_id").isNotNull())
    return unusual_days(counts, "merchant_id", "used_on").select(
        "merchant_id", "used_on", F.col("n").alias("redemptions"), "usual", "spread", "deviation")
