"""Related shops, recommendations and model selection; the small logs are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from couponlens.model import selection
from couponlens.operators.history import daily_events, event, known_before
from couponlens.plans import customers, history, offline
from couponlens.schemas import OFFLINE_SCHEMA, ONLINE_SCHEMA, SCORING_SCHEMA
from couponlens.sinks.text import read_predictions
from datafolders import data_dir
from test_model import pair_auc

ANN, BEN, CAM, DEE = 1, 2, 3, 4


@pytest.fixture
def shops(spark, scratch):
    """Ann and Ben buy from shops 1 and 2, Ben and Dee from 3, Cam from 1, Dee from 4; one row has no real date."""
    visits = [(ANN, 1), (BEN, 1), (CAM, 1), (ANN, 2), (BEN, 2), (BEN, 3), (DEE, 3), (DEE, 4), (DEE, 4)]
    rows = [(user, shop, None, None, None, None, "20160105") for user, shop in visits]
    rows += [(ANN, 4, None, None, None, None, "20160231"), (ANN, 1, "c", "0.9", "1", "20160101", "20160105"),
             (ANN, 1, None, None, None, None, "20160109"), (CAM, 1, "c", "0.9", "1", "20160101", "20160108")]
    spark.createDataFrame(rows, OFFLINE_SCHEMA).write.parquet(f"{scratch}/offline_log.parquet")
    return scratch


def test_related_shops_and_recommendations(spark, shops):
    related = {tuple(r)[:4]: r.similarity for r in offline.related_merchants(spark, shops).collect()}
    assert related == pytest.approx({(1, 1, 2, 2): 2 / 3, (1, 2, 3, 1): 1 / 4, (2, 1, 1, 2): 2 / 3, (2, 2, 3, 1): 1 / 3,
                                     (3, 1, 4, 1): 1 / 2, (3, 2, 2, 1): 1 / 3, (3, 3, 1, 1): 1 / 4, (4, 1, 3, 1): 1 / 2})
    found = sorted(tuple(r) for r in customers.shop_recommendations(spark, shops).collect())
    assert found == [(ANN, 1, 3, 0.583333333, 2), (BEN, 1, 4, 0.5, 1), (CAM, 1, 2, 0.666666667, 1), (CAM, 2, 3, 0.25, 1),
                     (DEE, 1, 2, 0.333333333, 1), (DEE, 2, 1, 0.25, 1)]
    assert [r.merchant_id for r in customers.shop_recommendations(spark, shops, k=1).where("user_id = 3").collect()] == [2]


def test_customers_won_with_a_coupon_come_back(spark, shops):
    # a coupon won Ann, who came back; Cam used one only on a later day, and Ben never did
    found = {r.merchant_id: tuple(r)[1:] for r in offline.coupon_customer_return(spark, shops).collect()}
    assert found[1] == (1, 1, 1.0, 2, 1, 0.5) and found[4] == (0, 0, None, 1, 0, 0.0)


@pytest.fixture(scope="module")
def receipts(spark):
    return selection.with_history(history.receipt_history_features(spark, data_dir("sf0.001"))).checkpoint()


def test_selection_judges_every_candidate_on_the_latest_month(spark, receipts, scratch):
    rows = receipts.where("source = 'history'").toPandas()
    days = np.array(rows["received_on"], "datetime64[D]")
    month = days.max().astype("datetime64[M]").astype("datetime64[D]")
    train, test = rows[days <= month - 16], rows[days >= month]
    found = {(r.features, r.penalty): r for r in history.choose_model(receipts, f"{scratch}/out").collect()}
    assert found.keys() == {(f, p) for f in ("receipt", "history") for p in (0.001, 0.01, 0.1, 1.0)}
    for features, names in selection.FEATURE_SETS.items():
        models = selection.fit_penalties(spark.createDataFrame(train[["label", *names]]), names, [0.001, 1.0])
        for penalty, model in zip([0.001, 1.0], models):
            weights = model.stages[1].coefficients.toArray()
            x, sd = train[list(names)].to_numpy(float), train[list(names)].to_numpy(float).std(0, ddof=1)
            missed = 1 / (1 + np.exp(-x @ weights - model.stages[1].intercept)) - train["label"]
            z = (x - x.mean(0)) / np.where(sd > 0, sd, 1)
            # at the optimum no weight can lower the penalised loss
            assert np.abs(z.T @ missed / len(x) + penalty * weights * sd).max() < 1e-5 and abs(missed.mean()) < 1e-5
            odds = test[list(names)].to_numpy(float) @ weights + model.stages[1].intercept
            loss = np.logaddexp(0, np.where(test["label"] == 1, -odds, odds)).mean()
            assert found[features, penalty].log_loss == pytest.approx(loss, abs=1e-7)
            assert found[features, penalty].auc == pytest.approx(pair_auc(odds, test["label"].to_numpy()), abs=1e-3)
    chosen = [r for r in found.values() if r.chosen]
    assert len(chosen) == 1 and chosen[0].log_loss == min(r.log_loss for r in found.values())
    july = receipts.where("source = 'scoring'")
    again = selection.score_with(PipelineModel.load(f"{scratch}/out/model"), july)
    written = read_predictions(spark, f"{scratch}/out/predictions")
    assert written.count() == july.count() == again.count() > 0
    assert written.agg(F.sum("use_prob")).first()[0] == pytest.approx(again.agg(F.sum("use_prob")).first()[0])


def test_only_days_to_know_the_history_of_have_a_row(spark):
    days = [(1, "receipts", 1), (1, "purchases", 2), (1, "purchases", 3), (1, None, 4), (2, "purchases", 1)]
    events = spark.createDataFrame([], "user_id long, day date, receipts int, redeemed int, purchases int, asked boolean")
    for user, kind, day in days:
        row = spark.range(1).select(F.lit(user).cast("long").alias("user_id"), F.make_date(F.lit(2016), F.lit(5), F.lit(day)).alias("day"))
        events = events.union(daily_events(row, "user_id", event("day", kind)))
    found = {(r.user_id, r.day.day): (r.receipts, r.purchases, r.last_receipt and r.last_receipt.day)
             for r in known_before(events, "user_id").collect()}
    assert found == {(1, 1): (0, 0, None), (1, 4): (1, 2, 1)}


def test_equal_receipts_are_fitted_as_one_row(spark, receipts, monkeypatch):
    fitted = []
    fit = selection.LogisticRegression.fit
    monkeypatch.setattr(selection.LogisticRegression, "fit", lambda self, rows, *a: fitted.append(rows.count()) or fit(self, rows, *a))
    train = receipts.where("source = 'history'")
    selection.fit_penalties(train, selection.FEATURE_SETS["receipt"], [0.1])
    assert fitted == [train.select("label", *selection.FEATURE_SETS["receipt"]).distinct().count()]


def test_selection_without_anything_to_learn(spark, scratch):
    for name, schema in (("offline_log", OFFLINE_SCHEMA), ("online_log", ONLINE_SCHEMA), ("scoring_log", SCORING_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert history.redemption_model_selection(spark, scratch).count() == 0
    assert customers.shop_recommendations(spark, scratch).count() == 0
