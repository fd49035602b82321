"""Area under the ROC curve of scored validation rows.

:func:`exact_auc` is the Mann-Whitney statistic: the share of (label 1,
label 0) pairs where the positive scores higher, ties counting half.  Rows
are first counted per distinct score, then a distributed running total of
negatives below each score gives the pair counts without any global sort
into one task.

:func:`binned_auc` groups the scores into at most 1,000 equal-frequency
bins (bounds from a mergeable quantile sketch) and treats each bin as one
threshold, as MLlib's evaluator does with its default 1,000 bins.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlens.operators.prefix import running_total_before

MAX_BINS = 1000


def _score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"))


def _auc_from_counts(counts: DataFrame) -> DataFrame:
    ordered = running_total_before(counts, "score", "neg", "neg_below")
    return ordered.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))).alias("_wins"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
    ).select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("auc"),
        F.coalesce("positives", F.lit(0).cast("long")).alias("positives"),
        F.coalesce("negatives", F.lit(0).cast("long")).alias("negatives"),
    )


def exact_auc(scored: DataFrame, score: str = "use_prob", label: str = "label") -> DataFrame:
    """One row ``(auc, positives, negatives)``; auc NULL when a class is empty."""
    return _auc_from_counts(_score_counts(scored, score, label))


def exact_auc_by(scored: DataFrame, key: str, score: str = "use_prob", label: str = "label") -> DataFrame:
    """``key, auc``: the exact AUC of the rows of each key; NULL where a class is empty."""
    return counted_auc_by(scored.groupBy(key, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")), key)


def counted_auc_by(counts: DataFrame, key: str) -> DataFrame:
    """The same from one row for each key and ``score``, with its rows of label 1 (``pos``) and 0 (``neg``).

    One running total over all keys serves every key: the negatives of earlier
    keys are taken off again.  Pairs are counted in whole numbers.
    """
    ordered = running_total_before(counts.withColumn("_at", F.struct(key, "score")), "_at", "neg", "neg_below")
    positives = F.col("pos").cast("decimal(19,0)")
    totals = ordered.groupBy(key).agg(
        F.sum((positives * (2 * F.col("neg_below") + F.col("neg"))).cast("decimal(38,0)")).alias("_twice"),
        F.min("neg_below").alias("_earlier"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    wins = F.col("_twice") - (2 * F.col("_earlier")).cast("decimal(19,0)") * F.col("_p").cast("decimal(18,0)")
    pairs = F.col("_p").cast("double") * F.col("_n")
    return totals.select(key, F.when(pairs > 0, wins.cast("double") / 2 / pairs).alias("auc"))


def binned_auc(scored: DataFrame, score: str = "use_prob", label: str = "label",
               max_bins: int = MAX_BINS) -> DataFrame:
    """One row ``(auc, bins)`` from at most ``max_bins`` equal-frequency bins."""
    probs = [i / max_bins for i in range(1, max_bins)]
    bounds = scored.agg(F.percentile_approx(F.col(score).cast("double"), probs, 10 * max_bins)
                        .alias("b")).first()["b"] or []
    splits = [float("-inf"), *sorted(set(float(b) for b in bounds)), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_score", outputCol="bin").transform(
        scored.select(F.col(score).cast("double").alias("_score"), F.col(label).alias("_label")))
    per_bin = _score_counts(bucketed, "bin", "_label")
    below = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    totals = per_bin.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    return totals.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))).alias("_wins"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"), F.count(F.lit(1)).alias("bins"),
    ).select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_wins") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc"),
        F.col("bins").cast("int").alias("bins"),
    )


def mllib_auc(predictions: DataFrame, label: str = "label",
              raw: str = "rawPrediction") -> float:
    """MLlib's binned area under ROC of a ``model.transform`` output."""
    evaluator = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=raw,
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(predictions))
