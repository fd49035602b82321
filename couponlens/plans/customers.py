"""What shops' customers do: how many there are, where they go next, and whether coupons bring them back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from couponlens.functions import month_text, parse_day, ratio
from couponlens.model.counted import fit_counted
from couponlens.operators.day_summaries import daily_users, distinct_users
from couponlens.operators.influence import influence
from couponlens.plans.offline import related_merchants
from couponlens.session import checkpoint_root, dealt_by, scratch_dir
from couponlens.sources.tables import read_offline_log


def purchases(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, merchant_id, used_on`` of every purchase in a shop, with or without coupon."""
    log = read_offline_log(spark, root).select("user_id", "merchant_id", parse_day("date").alias("used_on"))
    return log.where("used_on is not null")


def month_ends(months: list[date]) -> list[tuple[date, date]]:
    """First and last day of every range of whole months, from the months' first days."""
    last = {m: date.fromordinal(date(m.year + m.month // 12, m.month % 12 + 1, 1).toordinal() - 1) for m in months}
    return [(a, last[b]) for a in months for b in months if a <= b]


def distinct_users_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers of each shop in every range of whole months, from stored daily summaries."""
    stored = scratch_dir(spark, "daily-users")
    daily_users(purchases(spark, root), "merchant_id", "used_on", "user_id").write.parquet(stored)
    summaries = spark.read.parquet(stored)
    months = [r.month for r in summaries.select(F.trunc("day", "month").alias("month")).distinct().sort("month").collect()]
    found = distinct_users(summaries, "merchant_id", month_ends(months))
    return found.select("merchant_id", month_text("first_day").alias("first_month"), month_text("last_day").alias("last_month"),
                        "users_est")


def merchant_influence(spark: SparkSession, root: str) -> DataFrame:
    """Shops by how strongly customers of other shops move on to them."""
    bought = purchases(spark, root)
    customers = bought.groupBy("merchant_id").agg(F.count_distinct("user_id").alias("customers"))
    return customers.join(influence(bought, "user_id", "merchant_id", "used_on"), "merchant_id")


def shop_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every customer, up to ``k`` shops that are new to them and related to those they buy from.

    A shop's score adds up its similarity to each of the customer's shops that list it as related.
    """
    own = purchases(spark, root).select("user_id", "merchant_id").distinct()
    related = related_merchants(spark, root).groupBy("merchant_id").agg(
        F.collect_list(F.struct(F.col("related_merchant_id").alias("merchant_id"), "similarity")).alias("related"))
    # the customer's own shops come along without a similarity, so that one grouping finds and drops them
    itself = F.array(F.struct("merchant_id", F.lit(None).cast("double").alias("similarity")))
    listed = own.join(related, "merchant_id", "left").select(
        "user_id", F.concat(itself, F.coalesce("related", F.array())).alias("shops"))
    # each customer's lists meet before they become rows, which are many more
    scored = (dealt_by(listed, "user_id").select("user_id", F.inline("shops")).groupBy("user_id", "merchant_id")
              .agg(F.round(F.sum("similarity"), 9).alias("score"), F.count("similarity").alias("because_of"),
                   F.count("*").alias("n")).where("n = because_of"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "merchant_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "rank", "merchant_id", "score", "because_of"))


def monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers counted by what was known before each month and what they did then.

    Columns: ``month``, ``ln_receipts`` and ``ln_purchases`` (ln(1 + n) of those before the month), ``ones`` (got a
    coupon in the month), ``zeros`` (did not), and ``ones_back`` and ``zeros_back``, how many of them bought in the next month.
    """
    log = read_offline_log(spark, root)
    received = F.when(F.col("coupon_id").isNotNull(), parse_day("date_received"))
    events = log.select("user_id", F.explode(F.array(
        F.struct(F.trunc(received, "month").alias("month"), F.lit(1).alias("receipts"), F.lit(0).alias("purchases")),
        F.struct(F.trunc(parse_day("date"), "month").alias("month"), F.lit(0).alias("receipts"), F.lit(1).alias("purchases"))
    )).alias("e")).select("user_id", "e.*").where("month is not null")
    monthly = events.groupBy("user_id", "month").agg(F.sum("receipts").alias("receipts"), F.sum("purchases").alias("purchases"))
    checkpoint_root(spark)
    monthly = monthly.checkpoint()
    with_receipts = {r.month for r in monthly.where("receipts > 0").select("month").distinct().collect()}
    following = {m: date(m.year + m.month // 12, m.month % 12 + 1, 1) for m in with_receipts}
    months = sorted(m for m, after in following.items() if after in with_receipts)
    # every customer has a row for each of these months and the month after it
    calendar = sorted({*months, *(following[m] for m in months)})
    every = monthly.select("user_id").distinct().select(
        "user_id", F.explode(F.lit(calendar).cast("array<date>")).alias("month"), F.lit(0).alias("receipts"), F.lit(0).alias("purchases"))
    filled = monthly.union(every).groupBy("user_id", "month").agg(F.sum("receipts").alias("receipts"), F.sum("purchases").alias("purchases"))
    order = Window.partitionBy("user_id").orderBy("month")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    known = filled.select("month", "receipts", F.sum("receipts").over(before).alias("earlier_receipts"),
                          F.sum("purchases").over(before).alias("earlier_purchases"),
                          (F.lead("purchases").over(order) > 0).alias("back"))
    known = known.where(F.col("month").isin(months) & (F.col("earlier_receipts") + F.col("earlier_purchases") > 0))
    treated = F.col("receipts") > 0
    return known.groupBy("month", F.log1p("earlier_receipts").alias("ln_receipts"), F.log1p("earlier_purchases").alias("ln_purchases")).agg(
        F.count_if(treated).alias("ones"), F.count_if(~treated).alias("zeros"),
        F.count_if(treated & F.col("back")).alias("ones_back"), F.count_if(~treated & F.col("back")).alias("zeros_back"))


def coupon_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per month, how much more often customers come back after a coupon, adjusted for their history.

    Loyal customers get more coupons, so a plain comparison overstates the effect.  Each customer is
    weighted by how unlikely it was, given earlier receipts and purchases, to be treated as they were.
    """
    counts = monthly_customers(spark, root).checkpoint()
    both = counts.groupBy("month").agg(F.sum("ones").alias("treated"), F.sum("zeros").alias("untreated")).where("treated > 0 and untreated > 0")
    counts = counts.join(F.broadcast(both), "month")  # one row for each month
    features = ("ln_receipts", "ln_purchases")
    fitted = [(month, *terms.values()) for month, terms in fit_counted(counts, "month", features).items()]
    models = spark.createDataFrame(fitted, "month date, intercept double, a double, b double")
    chance = 1 / (1 + F.exp(-(F.col("intercept") + F.col("a") * F.col("ln_receipts") + F.col("b") * F.col("ln_purchases"))))
    weighed = counts.join(F.broadcast(models), "month").withColumn("p", chance)

    def rate(side: str, weight: Column) -> Column:
        return ratio(F.sum(F.col(f"{side}_back") * weight), F.sum(F.col(side) * weight))

    rates = weighed.groupBy("month", "treated", "untreated").agg(
        rate("ones", 1 / F.col("p")).alias("treated_rate"), rate("zeros", 1 / (1 - F.col("p"))).alias("untreated_rate"),
        rate("ones", F.lit(1)).alias("plain_treated"), rate("zeros", F.lit(1)).alias("plain_untreated"))
    return rates.select(month_text("month").alias("month"), "treated", "untreated", "treated_rate", "untreated_rate",
                        ratio("treated_rate", "untreated_rate").alias("effect"),
                        ratio("plain_treated", "plain_untreated").alias("plain_effect"))
