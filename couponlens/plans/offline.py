"""Reports over the offline (in-shop) and scoring logs.

These logs use SQL NULL for missing values.  Dates are valid only as eight
digits forming a real calendar day.  The 15-day label: a receipt is
redeemed when the coupon is used 0 to 15 days after it was received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from couponlens.functions import (days_between, discount_paid_fraction, distance_value,
                                  month_text, parse_day, ratio)
from couponlens.functions import REDEMPTION_WINDOW_DAYS
from couponlens.model import features as feat
from couponlens.operators import consumption as cons
from couponlens.operators import receipts as rec
from couponlens.operators.ranking import top_k
from couponlens.schemas import FEATURES
from couponlens.sources.tables import read_offline_log, read_scoring_log

TOP_K = 10


def coupon_period_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid-date redemptions per coupon in the early, mid and late thirds of the month."""
    redeemed = rec.redeemed_rows(read_offline_log(spark, root).select("coupon_id", "date"))
    return rec.period_counts(redeemed)


def coupon_period_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of each coupon's redemptions per third of the month, rounded half up."""
    return rec.period_shares(coupon_period_counts(spark, root))


def first_coupon_distributions(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The first ``k`` coupons of the period distribution in text order."""
    return top_k(coupon_period_distribution(spark, root), [F.col("coupon_id").asc()], k)


def coupon_period_distribution_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Period shares per coupon and calendar month of use, with the use count."""
    redeemed = rec.redeemed_rows(read_offline_log(spark, root).select("coupon_id", "date"))
    counts = rec.period_counts(redeemed.withColumn("month", month_text("used_on")),
                               keys=("coupon_id", "month"))
    shares = rec.period_shares(counts, keys=("coupon_id", "month", "total"))
    return shares.withColumnRenamed("total", "uses").select(
        "coupon_id", "month", "uses", "early_prob", "mid_prob", "late_prob")


def offline_coupon_usage(spark: SparkSession, root: str) -> DataFrame:
    """Redemptions per coupon in the offline log (any non-NULL use date)."""
    return cons.coupon_usage(read_offline_log(spark, root), null_token=False)


def offline_merchant_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Negative, normal and positive rows per shop merchant."""
    return cons.merchant_consumption(read_offline_log(spark, root), null_token=False)


def offline_merchant_positive_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Shop merchants with total and rounded positive ratio."""
    return cons.with_positive_ratio(offline_merchant_consumption(spark, root))


def offline_log_typed(spark: SparkSession, root: str) -> DataFrame:
    """Every offline row with parsed dates and flags for junk dates."""
    typed = rec.type_offline(read_offline_log(spark, root))
    return typed.select("user_id", "merchant_id", "coupon_id", "discount_rate", "distance",
                        "received_on", "used_on", "bad_received", "bad_used")


def scoring_log_typed(spark: SparkSession, root: str) -> DataFrame:
    """Every scoring row with the parsed receipt date and a junk flag."""
    typed = rec.type_scoring(read_scoring_log(spark, root))
    return typed.select("user_id", "merchant_id", "coupon_id", "discount_rate", "distance",
                        "received_on", "bad_received")


def redeemed_coupon_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows where a coupon was used on a valid date, with ``used_on``."""
    redeemed = rec.redeemed_rows(read_offline_log(spark, root))
    return redeemed.select("user_id", "merchant_id", "coupon_id", "discount_rate",
                           "date_received", "used_on")


def received_coupon_rows(spark: SparkSession, root: str) -> DataFrame:
    """Coupon receipts with a valid receipt date and both dates parsed."""
    received = rec.received_rows(read_offline_log(spark, root))
    return received.select("user_id", "merchant_id", "coupon_id", "discount_rate", "distance",
                           "received_on", "used_on")


def use_period_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid-date redemptions tagged with the third of the month of use."""
    redeemed = rec.redeemed_rows(read_offline_log(spark, root).select("coupon_id", "date"))
    return rec.with_use_period(redeemed).select("coupon_id", "used_on", "period")


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return rec.with_labels(rec.received_rows(read_offline_log(spark, root)))


def redemption_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each usable receipt with its delay to use and 15-day label."""
    return _labels(spark, root).select("user_id", "merchant_id", "coupon_id", "received_on",
                                       "used_on", "days_to_use", "label")


def receive_weekday_rows(spark: SparkSession, root: str) -> DataFrame:
    """Weekday of receipt (Sunday 1 .. Saturday 7) of each usable receipt."""
    received = rec.received_rows(read_offline_log(spark, root).select(
        "user_id", "coupon_id", "date_received"))
    return received.select("user_id", "coupon_id", "received_on",
                           F.dayofweek("received_on").cast("int").alias("receive_weekday"))


def _rate_by(df: DataFrame, keys: list, extra: tuple = ()) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.count_if(F.col("label") == 1).alias("redeemed_15d"), *extra)
            .withColumn("rate", ratio("redeemed_15d", "receipts")))


def coupon_redemption_rate(spark: SparkSession, root: str) -> DataFrame:
    """Receipts, 15-day redemptions and rate per coupon."""
    return _rate_by(_labels(spark, root), ["coupon_id"])


def merchant_redemption_rate(spark: SparkSession, root: str) -> DataFrame:
    """Receipts, 15-day redemptions, distinct coupons and rate per shop merchant."""
    out = _rate_by(_labels(spark, root), ["merchant_id"],
                   (F.count_distinct("coupon_id").alias("distinct_coupons"),))
    return out.select("merchant_id", "receipts", "redeemed_15d", "distinct_coupons", "rate")


def _feature_rate(spark: SparkSession, root: str, feature: str) -> DataFrame:
    features = feat.redemption_features(read_offline_log(spark, root))
    return _rate_by(features, [feature])


def discount_redemption_rate(spark: SparkSession, root: str) -> DataFrame:
    """15-day redemption rate per paid-fraction discount value."""
    return _feature_rate(spark, root, "discount_rate")


def distance_redemption_rate(spark: SparkSession, root: str) -> DataFrame:
    """15-day redemption rate per distance band (-1.0 for missing)."""
    return _feature_rate(spark, root, "distance")


def weekday_redemption_rate(spark: SparkSession, root: str) -> DataFrame:
    """15-day redemption rate per weekday of receipt."""
    return _feature_rate(spark, root, "receive_weekday")


def label_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Receipts, 15-day redemptions, late uses and rate per receipt month."""
    labels = _labels(spark, root).withColumn("month", month_text("received_on"))
    late = F.count_if(F.col("days_to_use") > REDEMPTION_WINDOW_DAYS).alias("used_late")
    out = _rate_by(labels, ["month"], (late,))
    return out.select("month", "receipts", "redeemed_15d", "used_late", "rate")


def redemption_delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Uses per whole-day delay from receipt to use (negative delays included)."""
    log = read_offline_log(spark, root).select("coupon_id", "date_received", "date")
    delays = (rec.received_rows(log).where(F.col("used_on").isNotNull())
              .select(days_between("used_on", "received_on").alias("delay_days")))
    return (delays.groupBy("delay_days").agg(F.count(F.lit(1)).alias("uses"))
            .withColumn("within_15d", F.col("delay_days").between(0, REDEMPTION_WINDOW_DAYS)))


def user_coupon_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user: receipts, 15-day redemptions, purchases without coupon, shops, rate."""
    log = read_offline_log(spark, root).select("user_id", "merchant_id", "coupon_id",
                                               "date_received", "date")
    received_on = parse_day("date_received")
    delay = days_between(parse_day("date"), received_on)
    is_receipt = F.col("coupon_id").isNotNull() & received_on.isNotNull()
    return (log.groupBy("user_id").agg(
        F.count_if(is_receipt).alias("receipts"),
        F.count_if(is_receipt & delay.between(0, REDEMPTION_WINDOW_DAYS)).alias("redeemed_15d"),
        F.count_if(F.col("coupon_id").isNull() & F.col("date").isNotNull()).alias("plain_purchases"),
        F.count_distinct("merchant_id").alias("merchants"),
    ).withColumn("rate", ratio("redeemed_15d", "receipts")))


def coupon_receipt_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per coupon: receipts, receiving users, merchants, date range and discount texts."""
    received = rec.received_rows(read_offline_log(spark, root).select(
        "user_id", "merchant_id", "coupon_id", "discount_rate", "date_received"))
    return received.groupBy("coupon_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.min("received_on").alias("first_received"),
        F.max("received_on").alias("last_received"),
        F.count_distinct("discount_rate").alias("discount_texts"),
    )


def discount_rate_values(spark: SparkSession, root: str) -> DataFrame:
    """Paid fraction for every distinct discount text of the offline and scoring logs."""
    texts = (read_offline_log(spark, root).select("discount_rate")
             .unionByName(read_scoring_log(spark, root).select("discount_rate"))
             .where(F.col("discount_rate").isNotNull()).distinct())
    return texts.select("discount_rate", discount_paid_fraction("discount_rate").alias("rate"))


def distance_values(spark: SparkSession, root: str) -> DataFrame:
    """Numeric distance for every distinct distance text (NULL included)."""
    texts = (read_offline_log(spark, root).select("distance")
             .unionByName(read_scoring_log(spark, root).select("distance")).distinct())
    return texts.select(F.col("distance").alias("distance_text"),
                        distance_value("distance").alias("distance"))


def unscorable_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rows that cannot be scored, with the reason."""
    return rec.unscorable_rows(read_scoring_log(spark, root))


def scoring_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows per value of each feature in history and in the July receipts.

    Both feature tables are tagged with their side and unpivoted to
    ``(feature, value)``; one aggregation counts each side per value and a
    window over the few values of each feature turns counts into shares.
    """
    def long(df: DataFrame, side: str) -> DataFrame:
        pairs = F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
            for f in FEATURES]))
        return df.select(F.lit(side).alias("side"), pairs.alias("fv")).select("side", "fv.*")

    both = (long(feat.redemption_features(read_offline_log(spark, root)), "history")
            .unionByName(long(feat.scoring_features(read_scoring_log(spark, root)), "scoring")))
    counts = both.groupBy("feature", "value").agg(
        F.count_if(F.col("side") == "history").alias("h"),
        F.count_if(F.col("side") == "scoring").alias("s"))
    per_feature = Window.partitionBy("feature")
    return counts.select(
        "feature", "value",
        F.coalesce(F.try_divide(F.col("h").cast("double"), F.sum("h").over(per_feature)),
                   F.lit(0.0)).alias("history_share"),
        F.coalesce(F.try_divide(F.col("s").cast("double"), F.sum("s").over(per_feature)),
                   F.lit(0.0)).alias("scoring_share"))


def coupon_customer_return(spark: SparkSession, root: str) -> DataFrame:
    """Per shop, how many customers came back on a later day, by whether a coupon won them.

    A coupon won the customer when one was used on their first day at the shop.
    """
    day = parse_day("date")
    customers = (read_offline_log(spark, root).where(day.isNotNull()).groupBy("merchant_id", "user_id")
                 .agg(F.min(day).alias("first"), F.max(day).alias("last"),
                      F.min(F.when(F.col("coupon_id").isNotNull(), day)).alias("first_coupon")))
    won, returned = F.col("first_coupon").eqNullSafe(F.col("first")), F.col("last") > F.col("first")
    counts = customers.groupBy("merchant_id").agg(
        F.count_if(won).alias("coupon_customers"), F.count_if(won & returned).alias("coupon_returned"),
        F.count_if(~won).alias("plain_customers"), F.count_if(~won & returned).alias("plain_returned"))
    return counts.select(
        "merchant_id", "coupon_customers", "coupon_returned",
        ratio("coupon_returned", "coupon_customers").alias("coupon_return_rate"),
        "plain_customers", "plain_returned", ratio("plain_returned", "plain_customers").alias("plain_return_rate"))


def related_merchants(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """For every shop, the ``k`` other shops whose customers overlap most with its own.

    ``similarity`` is the share of the customers of either shop that both have.
    Only customers of several shops make pairs of shops, and the pairs are
    counted in each task before they are shuffled.
    """
    log = read_offline_log(spark, root).where(parse_day("date").isNotNull())
    customers = log.select("merchant_id", "user_id").distinct()
    sizes = customers.groupBy("merchant_id").agg(F.count("*").alias("customers"))
    one, other = customers.alias("one"), customers.alias("other")
    shared = (one.join(other, (F.col("one.user_id") == F.col("other.user_id"))
                       & (F.col("one.merchant_id") < F.col("other.merchant_id")))
              .groupBy(F.col("one.merchant_id").alias("low"), F.col("other.merchant_id").alias("high"))
              .agg(F.count("*").alias("shared_users")))
    either = F.col("low_customers") + F.col("high_customers") - F.col("shared_users")
    pairs = (shared.join(sizes.toDF("low", "low_customers"), "low").join(sizes.toDF("high", "high_customers"), "high")
             .withColumn("similarity", F.col("shared_users").cast("double") / either))
    both = pairs.select(F.explode(F.array(F.struct(F.col("low").alias("merchant_id"), F.col("high").alias("related_merchant_id")),
                                          F.struct(F.col("high").alias("merchant_id"), F.col("low").alias("related_merchant_id"))))
                        .alias("pair"), "shared_users", "similarity").select("pair.*", "shared_users", "similarity")
    best = Window.partitionBy("merchant_id").orderBy(F.desc("similarity"), "related_merchant_id")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("merchant_id", "rank", "related_merchant_id", "shared_users", "similarity"))
