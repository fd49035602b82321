"""Readers: Parquet log tables, raw export text, CSV logs, the merchant table."""

from couponlens.sources.csv_logs import read_offline_csv, read_scoring_csv
from couponlens.sources.export_lines import (
    number_lines,
    parse_lines,
    read_export_folder,
    read_export_text,
    read_online_text,
    reject_lines,
    tag_splits,
)
from couponlens.sources.merchant_table import parse_merchant_lines, read_merchant_table
from couponlens.sources.tables import (
    read_offline_log,
    read_online_lines,
    read_online_log,
    read_scoring_log,
    read_table,
    table_path,
)

__all__ = [
    "parse_lines",
    "parse_merchant_lines",
    "number_lines",
    "read_export_folder",
    "read_export_text",
    "read_merchant_table",
    "read_offline_csv",
    "read_offline_log",
    "read_online_lines",
    "read_online_log",
    "read_online_text",
    "read_scoring_csv",
    "read_scoring_log",
    "read_table",
    "tag_splits",
    "reject_lines",
    "table_path",
]
