"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from couponlens.functions import days_between, is_present
from couponlens.operators.consumption import coupon_usage
from couponlens.operators.receipts import received_rows
from couponlens.operators.sketches import heavy_hitters
from couponlens.plans import approx
from couponlens.sources.tables import read_offline_log, read_online_log
from datafolders import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_per_merchant(spark, folder):
    root = data_dir(folder)
    log = read_online_log(spark, root)
    exact = log.groupBy("merchant_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(is_present("coupon_id", True), F.col("user_id"))).alias("cu"))
    est = approx.approx_distinct_users_per_merchant(spark, root)
    rows = est.join(exact, "merchant_id", "full_outer").collect()
    for r in rows:
        for e, x in ((r.users_est, r.users), (r.coupon_users_est, r.cu)):
            assert e is not None and x is not None
            if x <= 100:
                assert e == x
            else:
                assert abs(e - x) <= 0.1 * x


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_coupons_per_month_small_counts_exact(spark, folder):
    from couponlens.functions import blank_to_null, month_text, parse_day
    root = data_dir(folder)
    log = read_online_log(spark, root).where(is_present("coupon_id", True)).withColumn(
        "month", month_text(parse_day(blank_to_null("date_received")))).where("month is not null")
    exact = log.groupBy("month").agg(
        F.count_distinct("coupon_id").alias("r"),
        F.count_distinct(F.when(is_present("date", True), F.col("coupon_id"))).alias("d"))
    rows = approx.approx_distinct_coupons_per_month(spark, root).join(exact, "month").collect()
    assert len(rows) == exact.count()
    for row in rows:
        for e, x in ((row.received_est, row.r), (row.redeemed_est, row.d)):
            assert e == x if x <= 100 else abs(e - x) <= 0.05 * x


def test_delay_quantiles_are_close_ranks(spark):
    root = data_dir("sf0.01")
    log = read_offline_log(spark, root)
    delays = (received_rows(log).where(F.col("used_on").isNotNull())
              .select("merchant_id", days_between("used_on", "received_on").alias("d"))).toPandas()
    got = approx.approx_redemption_delay_quantiles(spark, root).toPandas().set_index("merchant_id")
    for merchant, group in delays.groupby("merchant_id"):
        values = sorted(group["d"])
        n = len(values)
        row = got.loc[merchant]
        assert row["uses"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            v = row[col]
            assert v in values
            slack = max(1, 0.01 * n)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - slack <= q * n <= hi + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_coupons_bounds(spark, folder):
    root = data_dir(folder)
    usage = {r.coupon_id: r.uses for r in coupon_usage(read_online_log(spark, root)).collect()}
    n = sum(usage.values())
    got = {r.coupon_id: r.uses_est for r in approx.approx_heavy_coupons(spark, root).collect()}
    for coupon, uses in usage.items():
        if uses >= 0.01 * n:
            assert coupon in got
    for coupon, est in got.items():
        assert usage[coupon] >= 0.005 * n
        assert abs(est - usage[coupon]) <= 0.001 * n


def test_heavy_hitters_with_few_counters_still_bounded(spark):
    # invented item stream: one hot item and a long tail
    rows = [("hot",)] * 3000 + [(f"i{i}",) for i in range(2000)] + [("warm",)] * 300
    df = spark.createDataFrame(rows, "item string").repartition(4)
    got = {r.item: r.uses_est for r in heavy_hitters(df, "item", min_share=0.05, k=50).collect()}
    n = len(rows)
    assert "hot" in got and "warm" in got
    assert 3000 - n / 51 <= got["hot"] <= 3000
