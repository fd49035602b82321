"""Receipts that land in batches: scored or quarantined, and counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponlens import jobs, streaming
from couponlens.model.fit import coefficients
from couponlens.model.persist import load_model
from couponlens.schemas import LANDINGS_SCHEMA
from couponlens.session import scratch_dir
from couponlens.sources.tables import read_table, table_path


def unscorable_and_scored_total(spark: SparkSession, root: str) -> DataFrame:
    """Streams the landed receipts through a saved model and proves per batch that none got lost."""
    work = scratch_dir(spark, "landed-receipts")
    jobs.fit_model_job(spark, table_path(root, "offline_log"), f"{work}/model", "parquet")
    # streams read a folder or a pattern; this pattern also fits a table that is a single file
    receipts = streaming.log_stream(spark, table_path(root, "{scoring_landings}"), LANDINGS_SCHEMA)
    streaming.landed_receipts_stream(receipts, coefficients(load_model(spark, f"{work}/model")), f"{work}/predictions",
                                     f"{work}/quarantine", f"{work}/checkpoint").awaitTermination()
    return streaming.landing_balance(read_table(spark, root, "scoring_landings"),
                                     spark.read.parquet(f"{work}/predictions"), spark.read.parquet(f"{work}/quarantine"))
