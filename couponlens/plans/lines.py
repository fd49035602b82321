"""Reports straight from raw online export lines.

The input is one row per physical line ``(file_name, line_no, line)``.
Parsing follows :mod:`couponlens.sources.export_lines`: header copies and
short lines are dropped, ``null`` becomes NULL, ``''`` stays present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponlens.operators import consumption as cons
from couponlens.sources.export_lines import parse_lines, reject_lines
from couponlens.sources.tables import read_online_lines

KEYS = ("file_name", "line_no")


def online_lines_parse(spark: SparkSession, root: str) -> DataFrame:
    """Good lines as ``file_name, line_no`` and the seven online fields as text."""
    return parse_lines(read_online_lines(spark, root), keep=KEYS)


def online_lines_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Dropped lines with reason header, blank or short."""
    return reject_lines(read_online_lines(spark, root), keep=KEYS)


def online_lines_coupon_usage(spark: SparkSession, root: str) -> DataFrame:
    """Redemptions per coupon computed from the parsed lines."""
    return cons.coupon_usage(parse_lines(read_online_lines(spark, root)))


def online_lines_merchant_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Class counts per merchant id text computed from the parsed lines."""
    return cons.merchant_consumption(parse_lines(read_online_lines(spark, root)))
