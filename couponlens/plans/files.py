"""The text files that the standalone jobs leave for other programs, as rows.

Each function runs a job over a data folder, which writes its files below the
session's scratch folder, and returns what the next program finds in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from couponlens import jobs
from couponlens.session import scratch_dir
from couponlens.sinks.text import read_predictions
from couponlens.sources.export_lines import read_export_folder
from couponlens.sources.tables import table_path


def written_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of the text files in a folder, numbered from 1 over all files by name."""
    lines = read_export_folder(spark, path)
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    before = (lines.groupBy("file_name").agg(F.count("*").alias("n"))
              .select("file_name", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return lines.join(before, "file_name").select((F.col("line_no") + F.col("before")).alias("line_no"), "line")


def coupon_usage_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the tab-separated coupon usage files, most used coupon first."""
    output = scratch_dir(spark, "coupon-usage-files")
    jobs.coupon_usage_job(spark, table_path(root, "online_log"), output, "parquet")
    return written_lines(spark, output)


def merchant_positive_ratio_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the one-file merchant ranking, highest positive ratio first."""
    output = scratch_dir(spark, "merchant-ratio-report")
    jobs.merchant_positive_ratio_job(spark, table_path(root, "online_log"), output, "parquet")
    return written_lines(spark, output)


def predict_redemption_file(spark: SparkSession, root: str) -> DataFrame:
    """Records of the prediction file, under the header names that it has."""
    output = scratch_dir(spark, "prediction-file")
    jobs.predict_redemption_job(spark, table_path(root, "offline_log"), table_path(root, "scoring_log"),
                                output, "parquet")
    return read_predictions(spark, f"{output}/predictions")
