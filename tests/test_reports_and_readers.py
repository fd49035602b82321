"""Ids as text, reports shown from one computation, saved models and counts of empty values."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from couponlens import jobs
from couponlens.model.features import scoring_features
from couponlens.model.fit import assemble
from couponlens.model.persist import load_model
from couponlens.operators import consumption as cons
from couponlens.plans.approx import approx_distinct_coupons_per_month
from couponlens.sources.export_lines import field_count
from couponlens.sources.tables import read_online_log
from datafolders import data_dir


def test_an_empty_coupon_id_counts_as_a_coupon(spark, scratch):
    rows = [("", "20160105", "20160106"), ("c1", "20160105", None)]
    (spark.createDataFrame(rows, "coupon_id string, date_received string, date string")
     .write.parquet(f"{scratch}/online_log.parquet"))
    row = approx_distinct_coupons_per_month(spark, scratch).first()
    assert (row.received_est, row.redeemed_est) == (2, 1)


def test_a_line_of_many_commas_is_counted_at_once(spark):
    start = time.time()
    line = spark.range(1).select(F.concat(F.lit("a"), F.repeat(F.lit(","), 100_000), F.lit("b,,")).alias("line"))
    assert line.select(field_count(F.col("line"))).first()[0] == 100_001
    assert time.time() - start < 20


def test_long_counts_widen_to_the_merchant_table(spark):
    log = read_online_log(spark, data_dir("sf0.001"))
    wide = cons.widen_class_counts(cons.merchant_class_counts(log))
    table = cons.merchant_consumption(log).where("negative + normal + positive > 0")
    assert sorted(wide.collect()) == sorted(table.collect())


def test_ratio_report_is_the_same_from_every_input(spark, scratch, capsys):
    source = f"{data_dir('sf0.001')}/online_log.parquet"
    jobs.merchant_consumption_job(spark, source, f"{scratch}/table", "parquet")
    capsys.readouterr()
    jobs.merchant_positive_ratio_job(spark, f"{scratch}/table", f"{scratch}/a")
    from_text = capsys.readouterr().out
    jobs.merchant_positive_ratio_job(spark, source, f"{scratch}/b", "parquet")
    assert capsys.readouterr().out == from_text and from_text.count("\n") > 10
    a, b = (spark.read.text(f"{scratch}/{name}").collect() for name in "ab")
    assert a == b


def test_a_saved_model_scores_in_a_later_run(spark, scratch):
    jobs.fit_model_job(spark, f"{data_dir('sf0.001')}/offline_log.parquet", f"{scratch}/model", "parquet")
    # made-up receipts; one user id is no number
    text = "User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received\n"
    text += "u7,12,9,150:20,3,20160702\n8,12,9,0.9,null,20160703\n"
    with open(f"{scratch}/scoring.csv", "w", encoding="utf-8") as file:
        file.write(text)
    jobs.score_receipts_job(spark.newSession(), f"{scratch}/model", f"{scratch}/scoring.csv", f"{scratch}/out")
    found = {r.User_id: float(r.use_prob) for r in spark.read.option("header", True).csv(f"{scratch}/out").collect()}
    receipts = scoring_features(jobs.read_scoring_csv(spark, f"{scratch}/scoring.csv"), keep=["date_received"])
    expected = load_model(spark, f"{scratch}/model").transform(assemble(receipts)).collect()
    assert found == pytest.approx({r.user_id: float(r.probability[1]) for r in expected}) and "u7" in found
