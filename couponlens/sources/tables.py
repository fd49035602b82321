"""Reading the coupon log tables from a data folder.

A data folder holds one Parquet table per log, named ``<table>.parquet``
(a file or a folder of part files).  Every query of :mod:`couponlens.plans`
takes such a folder and reads only the columns it needs; Catalyst prunes
the rest at the scan and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ONLINE_LOG = "online_log"
ONLINE_LINES = "online_lines"
OFFLINE_LOG = "offline_log"
SCORING_LOG = "scoring_log"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside data folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_online_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ONLINE_LOG)


def read_online_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ONLINE_LINES)


def read_offline_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, OFFLINE_LOG)


def read_scoring_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SCORING_LOG)
