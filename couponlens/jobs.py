"""Standalone batch jobs: read the logs, compute a report, write it, show its head.

Each job takes its input and output locations as arguments and runs on
whatever session it is given (``spark-submit`` on a cluster, or a local
session).  ``python -m couponlens <job> ...`` runs one from the command line.

Inputs are the source exports by default (comma-separated text with a
header, ``null`` for missing) and Parquet tables with ``--format parquet``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.model import evaluate as ev
from couponlens.model.features import redemption_features
from couponlens.model.fit import assemble, coefficients, fit_model, score
from couponlens.model.persist import load_model, save_model
from couponlens.model.split import keyed_split
from couponlens.operators import consumption as cons
from couponlens.operators import receipts as rec
from couponlens.operators.ranking import as_text, sort_by_id, sort_by_measure
from couponlens.plans.history import choose_model, history_features
from couponlens.plans.model import PREDICTION_COLUMNS, fit_random_split, predictions_for
from couponlens.plans.quality import bad_rows, table_report
from couponlens.schemas import PREDICTION_HEADER
from couponlens.sinks.text import write_predictions, write_report, write_tsv
from couponlens.sources.csv_logs import read_offline_csv, read_scoring_csv
from couponlens.sources.export_lines import parse_lines, read_export_folder, read_online_text, reject_lines
from couponlens.sources.merchant_table import read_merchant_table

SHOW = 10


def _online(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.parquet(path) if fmt == "parquet" else read_online_text(spark, path)


def _offline(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.parquet(path) if fmt == "parquet" else read_offline_csv(spark, path)


def _scoring(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.parquet(path) if fmt == "parquet" else read_scoring_csv(spark, path)


def _write_and_show(report: DataFrame, write: Callable[[DataFrame], None],
                    shown: Sequence[str] | None = None) -> None:
    """Writes a report and prints its first rows, computing it once."""
    kept = report.persist()
    try:
        write(kept)
        kept.select(*(shown or kept.columns)).show(SHOW, truncate=False)
    finally:
        kept.unpersist()


def coupon_usage_job(spark: SparkSession, source: str, output: str, fmt: str = "csv") -> DataFrame:
    """Writes ``coupon_id TAB uses``, most used first; refuses an existing output."""
    usage = sort_by_measure(cons.coupon_usage(_online(spark, source, fmt)), "uses", "coupon_id")
    _write_and_show(usage, lambda rows: write_tsv(rows, output))
    return usage


def merchant_consumption_job(spark: SparkSession, source: str, output: str,
                             fmt: str = "csv") -> DataFrame:
    """Writes ``merchant_id TAB negative TAB normal TAB positive`` in text order of id."""
    table = cons.merchant_consumption(_online(spark, source, fmt))
    ordered = sort_by_id(table, "merchant_id")
    _write_and_show(ordered, lambda rows: write_tsv(rows, output))
    return ordered


def coupon_period_distribution_job(spark: SparkSession, source: str, output: str,
                                   fmt: str = "csv", single_file: bool = True) -> DataFrame:
    """Writes ``coupon_id early_prob mid_prob late_prob`` in text order of coupon id."""
    redeemed = rec.redeemed_rows(_offline(spark, source, fmt).select("coupon_id", "date"))
    order = [F.col("coupon_id")]
    shares = rec.period_shares(rec.period_counts(redeemed)).orderBy(*order)
    _write_and_show(shares, lambda rows: write_report(rows, output, order, single_file))
    return shares


def merchant_positive_ratio_job(spark: SparkSession, source: str, output: str,
                                fmt: str = "table", single_file: bool = True) -> DataFrame:
    """Ranks merchants by rounded positive ratio and writes all six columns.

    ``source`` is the merchant table saved as text (``fmt='table'``) or an
    online log (``csv`` or ``parquet``), from which the table is computed.
    """
    if fmt == "table":
        table = read_merchant_table(spark, source)
    else:
        table = cons.merchant_consumption(_online(spark, source, fmt))
    # ids read from text rank like numbers too
    order = [F.desc("positive_ratio"), F.col("merchant_id").try_cast("long"), as_text("merchant_id")]
    ranked = cons.with_positive_ratio(table).orderBy(*order)
    _write_and_show(ranked, lambda rows: write_report(rows, output, order, single_file),
                    ["merchant_id", "positive_ratio", "positive", "total"])
    return ranked


def predict_redemption_job(spark: SparkSession, offline_source: str, scoring_source: str,
                           output: str, fmt: str = "csv", seed: int = 42) -> dict[str, float]:
    """Fits on a seeded 80% of history, reports validation AUC, scores the receipts.

    Writes ``output/predictions`` (one CSV file with header) and, next to
    it, ``output/unscorable`` with the receipts that could not be scored.
    Returns the exact and MLlib's binned validation AUC.
    """
    model, validation = fit_random_split(_offline(spark, offline_source, fmt), seed=seed)
    weights = coefficients(model)
    exact = ev.exact_auc(score(validation, weights)).first()
    labelled = validation.withColumn("label", F.col("label").cast("double"))
    binned = ev.mllib_auc(model.transform(assemble(labelled)))
    print(f"validation AUC {exact['auc']} (binned {binned}) on {exact['positives']} positive "
          f"and {exact['negatives']} negative rows")
    scoring = _scoring(spark, scoring_source, fmt)
    write_predictions(predictions_for(scoring, weights).select(*PREDICTION_COLUMNS),
                      f"{output}/predictions", header=PREDICTION_HEADER)
    rec.unscorable_rows(scoring).write.mode("overwrite").parquet(f"{output}/unscorable")
    return {"auc": exact["auc"], "auc_binned": binned}


def fit_model_job(spark: SparkSession, offline_source: str, model_path: str, fmt: str = "csv") -> None:
    """Fits the model on the keyed training rows of history and saves it for later runs."""
    split = keyed_split(redemption_features(_offline(spark, offline_source, fmt)))
    save_model(spark, fit_model(split.where(F.col("side") == "train")), model_path)


def select_model_job(spark: SparkSession, offline_source: str, scoring_source: str, online_source: str, output: str,
                     fmt: str = "csv") -> DataFrame:
    """Chooses features and penalty on the latest month; saves that model and its predictions below ``output``."""
    receipts = history_features(_offline(spark, offline_source, fmt), _scoring(spark, scoring_source, fmt),
                                _online(spark, online_source, fmt))
    candidates = choose_model(receipts, output)
    candidates.show(truncate=False)
    return candidates


def score_receipts_job(spark: SparkSession, model_path: str, scoring_source: str, output: str,
                       fmt: str = "csv", single_file: bool = True) -> None:
    """Scores receipts with a saved model; writes the prediction file, replacing an older one."""
    weights = coefficients(load_model(spark, model_path))
    predictions = predictions_for(_scoring(spark, scoring_source, fmt), weights)
    write_predictions(predictions.select(*PREDICTION_COLUMNS), output, header=PREDICTION_HEADER,
                      single_file=single_file)


def ingest_export_job(spark: SparkSession, source: str, output: str) -> None:
    """Parses a folder of raw export files into ``output/rows``, rejects into ``output/rejects``.

    The per-split line offsets are computed once; each output then reads
    the text again in parallel splits, which costs less than writing a copy
    of every line.
    """
    lines = read_export_folder(spark, source)
    keep = ("file_name", "line_no")
    parse_lines(lines, keep=keep).write.mode("overwrite").parquet(f"{output}/rows")
    reject_lines(lines, keep=keep).write.mode("overwrite").parquet(f"{output}/rejects")


def data_quality_job(spark: SparkSession, online: str, offline: str, scoring: str,
                     output: str) -> DataFrame:
    """Writes the quality report and, per log, the rows with a bad value (Parquet inputs)."""
    logs = (("online_log", spark.read.parquet(online), True),
            ("offline_log", spark.read.parquet(offline), False),
            ("scoring_log", spark.read.parquet(scoring), False))
    report = None
    for name, df, is_online in logs:
        part = table_report(df, name, is_online)
        report = part if report is None else report.unionByName(part)
        bad_rows(df, is_online).write.mode("overwrite").parquet(f"{output}/quarantine/{name}")
    report.write.mode("overwrite").parquet(f"{output}/report")
    return report
