"""Coupon receipts with what was known when they were received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.functions import days_between, parse_day
from couponlens.model import features as feat
from couponlens.model.selection import score_with, select_model, with_history
from couponlens.operators.history import daily_events, event, known_before
from couponlens.schemas import FEATURES, PREDICTION_HEADER
from couponlens.session import checkpoint_root, dealt_by, scratch_dir
from couponlens.sinks.text import write_predictions
from couponlens.sources.tables import read_offline_log, read_online_log, read_scoring_log

#: What each id's earlier events are called in the feature table.
KEYS = {"user_id": "user", "merchant_id": "merchant", "coupon_id": "coupon"}


def history_features(offline: DataFrame, scoring: DataFrame, online: DataFrame) -> DataFrame:
    """Labelled and July receipts with the earlier receipts and redemptions of their ids.

    Only days before the receipt count, so the same features can be had on the
    day a coupon is handed out.
    """
    receipts = (feat.redemption_features(offline).withColumn("source", F.lit("history"))
                .unionByName(feat.scoring_features(scoring).withColumn("source", F.lit("scoring")),
                             allowMissingColumns=True))
    received, used = parse_day("date_received"), parse_day("date")
    for key, name in KEYS.items():
        events = daily_events(offline.where("coupon_id is not null"), key, event(received, "receipts"),
                              event(used, "redeemed"))
        events = events.union(daily_events(scoring.where("coupon_id is not null"), key, event(received)))
        if key == "user_id":
            events = events.union(daily_events(online, key, event(used, "purchases")))
            # a user has few events a day, so they are brought together once and not counted before
            events = dealt_by(events, key)
        known = known_before(events, key).withColumnsRenamed(
            {"day": "received_on", "receipts": f"{name}_receipts", "redeemed": f"{name}_redeemed"})
        if key != "user_id":
            known = known.drop("purchases", "last_receipt")
        receipts = receipts.join(known, [key, "received_on"], "left")
    counts = [F.coalesce(f"{name}_{kind}", F.lit(0)).alias(f"{name}_{kind}")
              for kind in ("receipts", "redeemed") for name in KEYS.values()]
    return receipts.select("source", *KEYS, "received_on", "label", *FEATURES, *counts,
                           days_between("received_on", "last_receipt").alias("days_since_receipt"),
                           F.coalesce("purchases", F.lit(0)).alias("online_purchases"))


def receipt_history_features(spark: SparkSession, root: str) -> DataFrame:
    """The receipts of a data folder with what was known before each."""
    return history_features(read_offline_log(spark, root), read_scoring_log(spark, root), read_online_log(spark, root))


def choose_model(receipts: DataFrame, output: str) -> DataFrame:
    """Judges the candidate models; the chosen one is saved and scores the July receipts.

    ``output/model`` holds it as an MLlib pipeline and ``output/predictions`` the scored receipts.  Neither is
    written when there is nothing to learn from.  Returns one row for each candidate.
    """
    checkpoint_root(receipts.sparkSession)
    receipts = with_history(receipts).checkpoint()
    candidates, model = select_model(receipts)
    if model:
        model.write().overwrite().save(f"{output}/model")
        write_predictions(score_with(model, receipts.where("source = 'scoring'")), f"{output}/predictions",
                          header=PREDICTION_HEADER, single_file=False)
    return candidates


def redemption_model_selection(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Whether customer history helps the redemption model, and which penalty suits it, by the latest month."""
    return choose_model(receipt_history_features(spark, root), output or scratch_dir(spark, "selected-model"))
