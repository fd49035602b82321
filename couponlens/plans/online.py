"""Reports over the online log.

In the online log a field is missing when it is SQL NULL or the text
``null``; an empty string and junk dates count as present.  Every function
takes the Spark session and a data folder holding ``online_log.parquet``
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.functions import blank_to_null, is_present, month_text, parse_day, ratio
from couponlens.operators import consumption as cons
from couponlens.operators.ranking import as_text, top_k
from couponlens.session import dealt_by
from couponlens.sources.tables import read_online_log

TOP_K = 10


def coupon_usage(spark: SparkSession, root: str) -> DataFrame:
    """Redemptions per coupon: ``(coupon_id, uses)``; ``fixed`` is an ordinary id."""
    return cons.coupon_usage(read_online_log(spark, root))


def merchant_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Negative, normal and positive rows per merchant (merchants with only other rows absent)."""
    return cons.merchant_consumption(read_online_log(spark, root))


def merchant_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Long form ``(merchant_id, sample_type, n)`` before widening."""
    return cons.merchant_class_counts(read_online_log(spark, root))


def merchant_positive_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Merchant table with ``total`` and ``positive_ratio`` rounded half up to 3 decimals."""
    return cons.with_positive_ratio(merchant_consumption(spark, root))


def top_coupons(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most redeemed coupons, ties by coupon id."""
    usage = coupon_usage(spark, root)
    return top_k(usage, [F.col("uses").desc(), F.col("coupon_id").asc()], k)


def first_merchants(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The first ``k`` merchant table rows by merchant id in text order."""
    table = merchant_consumption(spark, root)
    return top_k(table, [as_text("merchant_id").asc()], k)


def top_merchants(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest rounded positive ratios: merchant_id, positive_ratio, positive, total."""
    ratios = merchant_positive_ratio(spark, root).select(
        "merchant_id", "positive_ratio", "positive", "total")
    return top_k(ratios, [F.col("positive_ratio").desc(), F.col("merchant_id").asc()], k)


def consumption_class_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every online row tagged with its consumption class."""
    log = read_online_log(spark, root).select("user_id", "merchant_id", "coupon_id", "date")
    return cons.with_consumption_class(log)


def coupon_usage_by_discount_online(spark: SparkSession, root: str) -> DataFrame:
    """Receipts, redemptions and their rate per discount text (missing grouped as NULL)."""
    log = read_online_log(spark, root).where(is_present("coupon_id", True))
    return (log.groupBy(blank_to_null("discount_rate").alias("discount_rate"))
            .agg(F.count(F.lit(1)).alias("received"),
                 F.count_if(is_present("date", True)).alias("redeemed"))
            .withColumn("rate", ratio("redeemed", "received")))


def _activity_month(log: DataFrame) -> DataFrame:
    """Adds ``month``: of the use date when valid, else of the receipt date."""
    day = F.coalesce(parse_day(blank_to_null("date")), parse_day(blank_to_null("date_received")))
    return log.withColumn("month", month_text(day)).where(F.col("month").isNotNull())


def merchant_consumption_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Class counts per merchant and calendar month of activity."""
    log = read_online_log(spark, root).select("merchant_id", "coupon_id", "date", "date_received")
    return cons.class_counts(_activity_month(log).drop("date_received"), ["merchant_id", "month"])


def user_online_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Class counts per user and the number of distinct merchants among counted rows."""
    log = read_online_log(spark, root).select("user_id", "merchant_id", "coupon_id", "date")
    # nearly every row is a new pair of user and merchant, so counting before the shuffle would save nothing
    return cons.class_counts(dealt_by(cons.filter_classified(log), "user_id"), ["user_id"],
                             extra=[F.count_distinct("merchant_id").alias("merchants")])


def monthly_online_activity(spark: SparkSession, root: str) -> DataFrame:
    """Class counts and distinct users per calendar month of activity."""
    log = read_online_log(spark, root).select("user_id", "coupon_id", "date", "date_received")
    return cons.class_counts(_activity_month(log).drop("date_received"), ["month"],
                             extra=[F.count_distinct("user_id").alias("distinct_users")])


def merchant_daily_redemptions(spark: SparkSession, root: str) -> DataFrame:
    """Redemptions on a valid use day per merchant and day, with the share of ``fixed``."""
    log = read_online_log(spark, root).select("merchant_id", "coupon_id", "date")
    used = (log.where(is_present("coupon_id", True))
            .withColumn("used_on", parse_day(blank_to_null("date")))
            .where(F.col("used_on").isNotNull()))
    return (used.groupBy("merchant_id", "used_on")
            .agg(F.count(F.lit(1)).alias("redemptions"),
                 F.count_if(F.col("coupon_id") == "fixed").alias("_fixed"))
            .select("merchant_id", "used_on", "redemptions",
                    ratio("_fixed", "redemptions").alias("fixed_share")))
