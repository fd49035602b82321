"""Approximate reports cheap enough for the largest log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.functions import blank_to_null, days_between, is_present, month_text, parse_day
from couponlens.operators.consumption import filter_redeemed
from couponlens.operators.receipts import received_rows
from couponlens.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from couponlens.sources.tables import read_offline_log, read_online_log


def approx_distinct_users_per_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per online merchant, overall and among coupon rows."""
    log = read_online_log(spark, root).select("merchant_id", "user_id", "coupon_id")
    with_coupon = F.when(is_present("coupon_id", True), F.col("user_id"))
    return log.groupBy("merchant_id").agg(
        approx_distinct("user_id").alias("users_est"),
        approx_distinct(with_coupon).alias("coupon_users_est"))


def approx_redemption_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per shop merchant: uses, approximate median and 90th percentile delay in days."""
    log = read_offline_log(spark, root).select("merchant_id", "coupon_id", "date_received", "date")
    delays = (received_rows(log).where(F.col("used_on").isNotNull())
              .select("merchant_id", days_between("used_on", "received_on").alias("delay")))
    q = approx_quantiles("delay", [0.5, 0.9])
    return (delays.groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("uses"), q.alias("_q"))
            .select("merchant_id", "uses", F.get("_q", 0).cast("int").alias("p50_days"),
                    F.get("_q", 1).cast("int").alias("p90_days")))


def approx_heavy_coupons(spark: SparkSession, root: str) -> DataFrame:
    """Coupons with at least 1% of all online redemptions, from one bounded-memory pass."""
    redeemed = filter_redeemed(read_online_log(spark, root).select("coupon_id", "date"))
    return heavy_hitters(redeemed, "coupon_id", min_share=0.01)


def approx_distinct_coupons_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct coupons received, and redeemed, per month of receipt."""
    log = read_online_log(spark, root).select("coupon_id", "date_received", "date")
    received = (log.where(is_present("coupon_id", True))
                .withColumn("month", month_text(parse_day(blank_to_null("date_received"))))
                .where(F.col("month").isNotNull()))
    redeemed_coupon = F.when(is_present("date", True), F.col("coupon_id"))
    return received.groupBy("month").agg(
        approx_distinct("coupon_id").alias("received_est"),
        approx_distinct(redeemed_coupon).alias("redeemed_est"))
