"""Choosing the features and the penalty of the redemption model on its latest month.

Candidates see either the receipt alone or also what was known of its user, shop
and coupon before that day.  Each is fitted on receipts whose outcome was known when
the latest month began, and judged by its mean log loss over that month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlens.functions import REDEMPTION_WINDOW_DAYS
from couponlens.model.evaluate import exact_auc_by
from couponlens.model.fit import count_equal, variance_ratio
from couponlens.schemas import FEATURES

COUNTS = ("user_receipts", "merchant_receipts", "coupon_receipts", "user_redeemed", "merchant_redeemed",
          "coupon_redeemed", "online_purchases")
FEATURE_SETS = {"receipt": FEATURES, "history": (*FEATURES, *[f"ln_{name}" for name in COUNTS], "days_since_receipt")}
PENALTIES = (0.001, 0.01, 0.1, 1.0)
MOST_STEPS, TOLERANCE = 200, 1e-10
CANDIDATES = "features string, penalty double, log_loss double, auc double, chosen boolean"


def with_history(receipts: DataFrame) -> DataFrame:
    """Adds the logarithms of the earlier counts; days since a receipt that never was count as -1."""
    return receipts.withColumns({f"ln_{name}": F.log1p(name) for name in COUNTS}
                                | {"days_since_receipt": F.coalesce("days_since_receipt", F.lit(-1))})


def fit_penalties(train: DataFrame, features: Sequence[str], penalties: Sequence[float]) -> list[PipelineModel]:
    """One model for each penalty; each takes rows with the named features.

    What is on the receipt itself takes few distinct values, so equal receipts are counted first; those with a history
    hardly ever are equal.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LogisticRegression(maxIter=MOST_STEPS, tol=TOLERANCE, standardization=True, family="binomial")
    counted = set(features) <= set(FEATURES)
    if counted:
        rows = assembler.transform(count_equal(train, features)).select("label", "features", "weight").persist()
        regression.setWeightCol("weight")
    else:
        rows = assembler.transform(train).select(F.col("label").cast("double").alias("label"), "features").persist()
    try:
        ratio = variance_ratio(rows) if counted else 1.0
        return [PipelineModel([assembler, regression.fit(rows, {regression.regParam: p * ratio})]) for p in penalties]
    finally:
        rows.unpersist()


def margin(model: PipelineModel) -> Column:
    """The log odds that a fitted model gives a row."""
    assembler, fitted = model.stages
    terms = [F.lit(float(w)) * F.col(name) for name, w in zip(assembler.getInputCols(), fitted.coefficients.toArray())]
    return sum(terms, F.lit(float(fitted.intercept)))


def judge(test: DataFrame, models: Sequence[PipelineModel]) -> dict[int, tuple[float, float | None]]:
    """Mean log loss and exact AUC of each model, by its place, from one copy of the test rows for each."""
    margins = F.array(*[margin(m) for m in models])
    scored = test.select("label", F.posexplode(margins).alias("model", "margin"))
    wrong = F.when(F.col("label") == 1, -F.col("margin")).otherwise(F.col("margin"))
    loss = F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))  # ln(1 + e^wrong) without overflow
    losses = scored.groupBy("model").agg(F.avg(loss).alias("log_loss"))
    return {r.model: (r.log_loss, r.auc) for r in losses.join(exact_auc_by(scored, "model", "margin"), "model").collect()}


def select_model(receipts: DataFrame) -> tuple[DataFrame, PipelineModel | None]:
    """The judged candidates, and the chosen one fitted anew on all labelled receipts.

    ``receipts`` holds labelled (``source`` history) and other receipts with the features of
    :func:`with_history`; it is read many times, so pass a written table.  Equal losses go to the model
    of fewer features, then to the larger penalty.  Without both labels in the training rows there are
    no candidates and no model.
    """
    spark, labelled = receipts.sparkSession, receipts.where("source = 'history'")
    latest = labelled.agg(F.max("received_on")).first()[0]
    if latest is None:
        return spark.createDataFrame([], CANDIDATES), None
    month = latest.replace(day=1)
    train = labelled.where(F.col("received_on") < month - timedelta(days=REDEMPTION_WINDOW_DAYS))
    if train.select("label").distinct().count() < 2:
        return spark.createDataFrame([], CANDIDATES), None
    names = [(features, penalty) for features in FEATURE_SETS for penalty in PENALTIES]
    models = [m for features in FEATURE_SETS.values() for m in fit_penalties(train, features, PENALTIES)]
    judged = judge(labelled.where(F.col("received_on") >= month), models)
    best = min(judged, key=lambda n: (round(judged[n][0], 12), len(FEATURE_SETS[names[n][0]]), -names[n][1]))
    table = spark.createDataFrame([(*names[n], *judged[n], n == best) for n in sorted(judged)], CANDIDATES)
    features, penalty = names[best]
    return table, fit_penalties(labelled, FEATURE_SETS[features], [penalty])[0]


def score_with(model: PipelineModel, receipts: DataFrame) -> DataFrame:
    """``user_id, merchant_id, coupon_id, date_received, use_prob, prediction`` of every receipt."""
    return model.transform(receipts).select(
        "user_id", "merchant_id", "coupon_id", F.date_format("received_on", "yyyyMMdd").alias("date_received"),
        vector_to_array("probability")[1].alias("use_prob"), "prediction")
