"""Structured Streaming versions of the coupon jobs.

Each job reads files as they land in a folder, keeps its progress and state
in a checkpoint folder and resumes from it after a stop, so every input row
is counted exactly once however often the job is restarted.
"""

from couponlens.streaming.jobs import (
    coupon_period_counts_stream,
    coupon_usage_stream,
    daily_redemptions_stream,
    ingest_export_stream,
    landed_receipts_stream,
    landing_balance,
    merchant_consumption_stream,
    scoring_stream,
    windowed_redemptions_stream,
)
from couponlens.streaming.landed import closed_days_stream, receipt_label_stream, set_aside_stream
from couponlens.streaming.sources import (
    export_file_stream,
    log_stream,
)

__all__ = [
    "closed_days_stream",
    "coupon_period_counts_stream",
    "coupon_usage_stream",
    "daily_redemptions_stream",
    "export_file_stream",
    "ingest_export_stream",
    "landed_receipts_stream",
    "landing_balance",
    "log_stream",
    "merchant_consumption_stream",
    "receipt_label_stream",
    "scoring_stream",
    "set_aside_stream",
    "windowed_redemptions_stream",
]
