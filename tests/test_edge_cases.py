"""Hand-written rows covering the rules' corner cases, through the text readers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from couponlens.model.features import redemption_features, scoring_features
from couponlens.operators import consumption as cons
from couponlens.operators import receipts as rec
from couponlens.sources.csv_logs import read_offline_csv, read_scoring_csv
from couponlens.sources.export_lines import read_online_text
from couponlens.sources.merchant_table import read_merchant_table

ONLINE_EXPORT = """User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date
1,10,1,c1,20:5,20160101,20160105
2,10,2,c1,20:5,20160101,null
3,10,0,null,null,null,20160102
4,9,1,fixed,fixed,20160103,20160103
4,9,1,fixed,fixed,20160103,20160103
5,8,0,null,null,null,null
User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date
6,10,1,c1,20:5,20160101,
7,100,1,,0.9,20160101,junk
"""

OFFLINE_EXPORT = """User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received,Date
1,10,c1,20:5,0,20160110,20160110
2,10,c1,0.9,null,20160105,20160120
3,10,c1,fixed,10,20160105,20160121
4,10,c2,null,,20160112,20160111
5,10,c2,10:20,3,20160220,20160306
6,10,c2,20:5:1,1,20160101,null
7,10,null,null,2,null,20160101
8,10,c3,0.5,2,null,20160131
9,10,c4,0:5,far,20160101,junk
"""

MERCHANT_TEXT = "m1\t0 15  1\n\n  m2 1\t\t78 1  \nm3 0 199 201\n \t \nm4 0 0 0\nm5\t3\t4\t0\n"


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)
    return folder


@pytest.fixture
def online(spark, scratch):
    return read_online_text(spark, _write(f"{scratch}/online", "part-0.csv", ONLINE_EXPORT))


@pytest.fixture
def offline(spark, scratch):
    return read_offline_csv(spark, _write(f"{scratch}/offline", "part-0.csv", OFFLINE_EXPORT))


def test_coupon_usage_counts_repeats_and_empty_ids(online):
    rows = {(r.coupon_id, r.uses) for r in cons.coupon_usage(online).collect()}
    assert rows == {("fixed", 2), ("", 1), ("c1", 1)}


def test_merchant_table_drops_other_only_merchants(online):
    rows = {tuple(r) for r in cons.merchant_consumption(online).collect()}
    assert rows == {("10", 1, 1, 1), ("100", 0, 0, 1), ("9", 0, 0, 2)}


def test_positive_ratio_rounds_half_up(online):
    rows = {(r.merchant_id, r.positive_ratio)
            for r in cons.with_positive_ratio(cons.merchant_consumption(online)).collect()}
    assert rows == {("100", 1.0), ("9", 1.0), ("10", 0.333)}


def test_usage_sum_equals_positive_sum(online):
    uses = cons.coupon_usage(online).agg(F.sum("uses")).first()[0]
    positive = cons.merchant_consumption(online).agg(F.sum("positive")).first()[0]
    assert uses == positive


def test_period_shares(offline):
    redeemed = rec.redeemed_rows(offline)
    rows = {tuple(r) for r in rec.period_shares(rec.period_counts(redeemed)).collect()}
    assert rows == {("c1", 0.333, 0.333, 0.333), ("c2", 0.5, 0.5, 0.0), ("c3", 0.0, 0.0, 1.0)}


def test_training_features(offline):
    got = {int(r.user_id): (r.label, r.discount_rate, r.distance, r.receive_weekday)
           for r in redemption_features(offline).collect()}
    assert got == {
        1: (1, 0.75, 0.0, 1),
        2: (1, 0.9, -1.0, 3),
        3: (0, 0.0, 10.0, 3),
        4: (0, 0.0, -1.0, 3),
        5: (1, -1.0, 3.0, 7),
        6: (0, 0.75, 1.0, 6),
        9: (0, 0.0, -1.0, 6),
    }


def test_scoring_features_equal_training_features(spark, scratch):
    scoring_text = "\n".join(line.rsplit(",", 1)[0] for line in OFFLINE_EXPORT.splitlines()) + "\n"
    offline = read_offline_csv(spark, _write(f"{scratch}/off", "a.csv", OFFLINE_EXPORT))
    scoring = read_scoring_csv(spark, _write(f"{scratch}/sc", "a.csv", scoring_text))
    cols = ["user_id", "discount_rate", "distance", "receive_weekday"]
    train = {tuple(r) for r in redemption_features(offline).select(*cols).collect()}
    score = {tuple(r) for r in scoring_features(scoring).select(*cols).collect()}
    assert train == score


def test_merchant_table_reader_and_ratio(spark, scratch):
    table = read_merchant_table(spark, _write(f"{scratch}/m", "part-00000", MERCHANT_TEXT))
    rows = {(r.merchant_id, r.total, r.positive_ratio)
            for r in cons.with_positive_ratio(table).collect()}
    assert rows == {("m1", 16, 0.063), ("m2", 80, 0.013), ("m3", 400, 0.503), ("m5", 7, 0.0)}


def test_merchant_table_reader_fails_on_bad_count(spark, scratch):
    folder = _write(f"{scratch}/bad", "part-00000", "m1 0 1 x\n")
    with pytest.raises(Exception, match="malformed merchant table line"):
        read_merchant_table(spark, folder).collect()


def test_merchant_table_reader_fails_on_short_line(spark, scratch):
    folder = _write(f"{scratch}/short", "part-00000", "m1 0 1\n")
    with pytest.raises(Exception, match="malformed merchant table line"):
        read_merchant_table(spark, folder).collect()


@pytest.mark.parametrize("day,period", [("20160110", "early"), ("20160111", "mid"),
                                        ("20160120", "mid"), ("20160121", "late"),
                                        ("20160131", "late"), ("20160101", "early")])
def test_period_boundaries(spark, day, period):
    df = spark.createDataFrame([("c", day)], "coupon_id string, date string")
    got = rec.with_use_period(rec.redeemed_rows(df)).first()["period"]
    assert got == period


@pytest.mark.parametrize("text", ["0", "2016013", "20160231", "2016-05-03", "NULL", "201601011",
                                  "20160101\n"])
def test_junk_dates_are_not_redemptions(spark, text):
    df = spark.createDataFrame([("c", text)], "coupon_id string, date string")
    assert rec.redeemed_rows(df).count() == 0
