"""The 15-day redemption model as queries.

Training rows are offline coupon receipts with a valid receipt date; the
label is 1 when the coupon was used 0 to 15 days after receipt.  Two splits
exist: the seeded random 80/20 split of the original job, and a keyed split
(MD5 of the receipt's identifiers) that is the same for any partitioning and
so gives a reproducible model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.functions import REDEMPTION_WINDOW_DAYS, month_text
from couponlens.model import evaluate as ev
from couponlens.model import features as feat
from couponlens.model.counted import fit_counted
from couponlens.model.features import feature_array
from couponlens.model.fit import coefficient_table, coefficients, fit_model, score
from couponlens.model.persist import load_model, save_model
from couponlens.model.split import keyed_split, random_split
from couponlens.schemas import FEATURES
from couponlens.session import checkpoint_root, scratch_dir
from couponlens.sources.tables import read_offline_log, read_scoring_log

PREDICTION_COLUMNS = ("user_id", "merchant_id", "coupon_id", "date_received", "use_prob",
                      "prediction")


def _features(spark: SparkSession, root: str) -> DataFrame:
    return feat.redemption_features(read_offline_log(spark, root))


def redemption_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled feature table: ids, received_on, label and the three features."""
    return _features(spark, root)


def scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled feature table of the July receipts, same rules as training."""
    return feat.scoring_features(read_scoring_log(spark, root))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``(label, features)`` with the ordered feature array."""
    return feature_array(_features(spark, root))


def train_validation_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Every labelled row with ``side`` from a seeded random 80/20 split."""
    return random_split(_features(spark, root), seed=seed)


def keyed_train_validation_split(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled row with its hash ``bucket`` and ``side``."""
    split = keyed_split(_features(spark, root))
    return split.select("user_id", "merchant_id", "coupon_id", "received_on", "label",
                        "bucket", "side")


def keyed_weights(spark: SparkSession, root: str) -> dict[str, float]:
    """Intercept and coefficients of the model fitted on the keyed training rows."""
    split = keyed_split(_features(spark, root))
    return coefficients(fit_model(split.where(F.col("side") == "train")))


def redemption_model_fit(spark: SparkSession, root: str) -> DataFrame:
    """``(term, coefficient)`` of the keyed-fit model."""
    split = keyed_split(_features(spark, root))
    model = fit_model(split.where(F.col("side") == "train"))
    return coefficient_table(spark, model)


def _written(split: DataFrame) -> DataFrame:
    """The split feature table, written once to the checkpoint folder.

    Fitting and validation then read the same rows back instead of parsing
    the log twice, and a lost executor re-reads the written rows.
    """
    checkpoint_root(split.sparkSession)
    return split.checkpoint(eager=True)


def _keyed_validation_scores(spark: SparkSession, root: str) -> DataFrame:
    split = _written(keyed_split(_features(spark, root)))
    weights = coefficients(fit_model(split.where(F.col("side") == "train")))
    return score(split.where(F.col("side") == "validation"), weights)


def validation_scores(spark: SparkSession, root: str) -> DataFrame:
    """Keyed validation rows with margin, use_prob and prediction."""
    return _keyed_validation_scores(spark, root).select(
        "user_id", "merchant_id", "coupon_id", "received_on", "label", "margin", "use_prob",
        "prediction")


def keyed_validation_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact pairwise AUC of the keyed-fit model on the keyed validation rows."""
    return ev.exact_auc(_keyed_validation_scores(spark, root))


def validation_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """AUC from at most 1,000 equal-frequency score bins, with the bin count."""
    return ev.binned_auc(_keyed_validation_scores(spark, root))


def predictions_for(scoring: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Usable scoring rows scored with ``weights``, in the prediction table's columns."""
    rows = feat.scoring_features(scoring, keep=["date_received"])
    return score(rows, weights).select(*PREDICTION_COLUMNS)


def keyed_predictions(spark: SparkSession, root: str) -> DataFrame:
    """July receipts scored by the keyed-fit model (no refit on scoring data)."""
    return predictions_for(read_scoring_log(spark, root), keyed_weights(spark, root))


def saved_model_scoring(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fits the keyed model, saves it, and scores the July receipts from a new session.

    The new session shares the cluster but nothing else, so the scores
    depend only on what was written to ``model_path``.
    """
    split = keyed_split(_features(spark, root))
    model = fit_model(split.where(F.col("side") == "train"))
    path = model_path or scratch_dir(spark, "redemption-model")
    save_model(spark, model, path)
    later = spark.newSession()
    reloaded = load_model(later, path)
    return predictions_for(read_scoring_log(later, root), coefficients(reloaded))


def fit_random_split(offline: DataFrame, seed: int = 42):
    """The original job's model: fit on a seeded random 80%; returns (model, validation)."""
    split = _written(random_split(feat.redemption_features(offline), seed=seed))
    model = fit_model(split.where(F.col("side") == "train"))
    return model, split.where(F.col("side") == "validation")


def predict_redemption(spark: SparkSession, root: str) -> DataFrame:
    """Every usable July receipt scored by the model fitted on a random 80% of history."""
    split = random_split(feat.redemption_features(read_offline_log(spark, root)), seed=42)
    model = fit_model(split.where(F.col("side") == "train"))
    return predictions_for(read_scoring_log(spark, root), coefficients(model))


def redemption_validation_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC on the random split's held-out 20%, with validation and positive counts."""
    model, validation = fit_random_split(read_offline_log(spark, root))
    auc = ev.exact_auc(score(validation, coefficients(model)))
    return auc.select("auc", (F.col("positives") + F.col("negatives")).alias("validation_rows"),
                      "positives")


def redemption_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per month of receipt, how a model fitted only on what was known before it scores.

    A receipt's label is known once its days to redeem are over, so training
    stops that many days before the month.  Months whose training rows lack one
    of the labels have no row.
    """
    checkpoint_root(spark)
    day = F.unix_date("received_on")
    counts = _features(spark, root).groupBy(month_text("received_on").alias("month"), day.alias("day"), *FEATURES).agg(
        F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") != 1).alias("zeros")).checkpoint()
    first = F.unix_date(F.to_date(F.concat("month", F.lit("-01"))))
    months = counts.select(F.col("month").alias("tested"), first.alias("first")).distinct()
    # one row for each month of the calendar
    known = (counts.join(F.broadcast(months), F.col("day") < F.col("first") - REDEMPTION_WINDOW_DAYS)
             .groupBy("tested", *FEATURES).agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")).checkpoint())
    size = {r.tested: r.ones + r.zeros for r in known.groupBy("tested").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
            .where("ones > 0 and zeros > 0").collect()}
    weights = fit_counted(known.where(F.col("tested").isin(list(size))), "tested", FEATURES)
    fitted = [(month, size[month], *terms.values()) for month, terms in weights.items()]
    terms = {term: f"_{term}" for term in ("intercept", *FEATURES)}
    models = spark.createDataFrame(fitted, "month string, train_rows long, "
                                   + ", ".join(f"{name} double" for name in terms.values()))
    scored = score(counts.join(F.broadcast(models), "month"), {term: F.col(name) for term, name in terms.items()})
    receipts = F.col("ones") + F.col("zeros")
    totals = scored.groupBy("month", "train_rows").agg(
        F.sum(receipts).alias("receipts"), F.sum("ones").alias("redeemed"),
        (F.sum(receipts * F.col("use_prob")) / F.sum(receipts)).alias("mean_prob"))
    by_score = scored.groupBy("month", F.col("use_prob").alias("score")).agg(F.sum("ones").alias("pos"), F.sum("zeros").alias("neg"))
    return totals.join(ev.counted_auc_by(by_score, "month"), "month").select(
        "month", "train_rows", "receipts", "redeemed", "mean_prob", "auc")


__all__ = [
    "FEATURES",
    "feature_vectors",
    "keyed_predictions",
    "keyed_train_validation_split",
    "keyed_validation_auc",
    "predict_redemption",
    "redemption_backtest",
    "redemption_features",
    "redemption_model_fit",
    "redemption_validation_auc",
    "saved_model_scoring",
    "scoring_features",
    "train_validation_split",
    "validation_auc_binned",
    "validation_scores",
]
