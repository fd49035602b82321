"""The files that jobs write hold what their readers expect."""

from __future__ import annotations

import pytest

from couponlens.plans import files, model, online
from couponlens.sinks.text import read_predictions, write_predictions
from datafolders import data_dir


def _lines(df):
    rows = sorted(df.collect())
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    return [r.line for r in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coupon_usage_lines(spark, folder):
    usage = online.coupon_usage(spark, data_dir(folder)).collect()
    want = [f"{r.coupon_id}\t{r.uses}" for r in sorted(usage, key=lambda r: (-r.uses, r.coupon_id))]
    assert want and _lines(files.coupon_usage_files(spark, data_dir(folder))) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merchant_ratio_lines(spark, folder):
    ranked = sorted(online.merchant_positive_ratio(spark, data_dir(folder)).collect(),
                    key=lambda r: (-r.positive_ratio, r.merchant_id))
    want = [" ".join(map(str, (r.merchant_id, r.negative, r.normal, r.positive, r.total, r.positive_ratio)))
            for r in ranked]
    assert want and _lines(files.merchant_positive_ratio_report(spark, data_dir(folder))) == want


def test_prediction_file_has_every_scored_receipt(spark):
    root = data_dir("odd")
    ids = ["user_id", "merchant_id", "coupon_id", "date_received"]
    found = files.predict_redemption_file(spark, root)
    assert found.columns == ["User_id", "Merchant_id", "Coupon_id", "Date_received", "use_prob", "prediction"]
    want = model.predict_redemption(spark, root).select(*ids).collect()
    assert sorted(tuple(r)[:4] for r in found.collect()) == sorted(tuple(map(str, r)) for r in want)


def test_prediction_file_keeps_odd_ids(spark, scratch):
    # coupon ids made up for the test
    ids = ["", " a ", "a,b", 'say "c"', '"', "back\\slash", "two\nlines"]
    rows = spark.createDataFrame([("u", "m", i, "20160701", 0.25, 0.0) for i in ids],
                                 "a string, b string, c string, d string, e double, f double")
    write_predictions(rows, f"{scratch}/out")
    assert sorted(r.c for r in read_predictions(spark, f"{scratch}/out").collect()) == sorted(ids)
