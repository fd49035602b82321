"""Command line: ``python -m couponlens <job> [options]``.

Jobs: coupon_usage, merchant_consumption, coupon_period_distribution,
merchant_positive_ratio, predict_redemption, fit_model, select_model,
score_receipts, ingest_export, data_quality.
Streams: coupon_usage_stream, merchant_consumption_stream,
coupon_period_counts_stream, daily_redemptions_stream,
windowed_redemptions_stream, scoring_stream, landed_receipts_stream,
ingest_export_stream.
Run ``python -m couponlens <job> --help`` for a job's arguments.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from couponlens import jobs, streaming
from couponlens.model.fit import coefficients
from couponlens.model.persist import load_model
from couponlens.schemas import LANDINGS_SCHEMA, OFFLINE_SCHEMA, ONLINE_SCHEMA, SCORING_SCHEMA

#: Streams that read one log, with the columns of that log.
LOG_STREAMS = {
    "coupon_usage_stream": (streaming.coupon_usage_stream, ONLINE_SCHEMA),
    "merchant_consumption_stream": (streaming.merchant_consumption_stream, ONLINE_SCHEMA),
    "coupon_period_counts_stream": (streaming.coupon_period_counts_stream, OFFLINE_SCHEMA),
    "daily_redemptions_stream": (streaming.daily_redemptions_stream, ONLINE_SCHEMA),
    "windowed_redemptions_stream": (streaming.windowed_redemptions_stream, ONLINE_SCHEMA),
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="couponlens")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("coupon_usage", "merchant_consumption", "coupon_period_distribution"):
        j = sub.add_parser(name)
        j.add_argument("input")
        j.add_argument("output")
        j.add_argument("--format", default="csv", choices=["csv", "parquet"])
    j = sub.add_parser("merchant_positive_ratio")
    j.add_argument("input", help="merchant table text folder, or an online log")
    j.add_argument("output")
    j.add_argument("--format", default="table", choices=["table", "csv", "parquet"])
    j = sub.add_parser("predict_redemption")
    j.add_argument("offline")
    j.add_argument("scoring")
    j.add_argument("output")
    j.add_argument("--format", default="csv", choices=["csv", "parquet"])
    j.add_argument("--seed", type=int, default=42)
    j = sub.add_parser("fit_model")
    j.add_argument("offline")
    j.add_argument("model")
    j.add_argument("--format", default="csv", choices=["csv", "parquet"])
    j = sub.add_parser("select_model")
    for name in ("offline", "scoring", "online", "output"):
        j.add_argument(name)
    j.add_argument("--format", default="csv", choices=["csv", "parquet"])
    j = sub.add_parser("score_receipts")
    j.add_argument("model")
    j.add_argument("scoring")
    j.add_argument("output")
    j.add_argument("--format", default="csv", choices=["csv", "parquet"])
    for name in ("coupon_period_distribution", "merchant_positive_ratio", "score_receipts"):
        sub.choices[name].add_argument("--many-files", action="store_true",
                                       help="write in parallel instead of to one file")
    j = sub.add_parser("ingest_export")
    j.add_argument("input")
    j.add_argument("output")
    j = sub.add_parser("data_quality")
    j.add_argument("online")
    j.add_argument("offline")
    j.add_argument("scoring")
    j.add_argument("output")
    for name in (*LOG_STREAMS, "scoring_stream", "landed_receipts_stream", "ingest_export_stream"):
        j = sub.add_parser(name)
        if name in ("scoring_stream", "landed_receipts_stream"):
            j.add_argument("model")
        j.add_argument("landing", help="folder or glob in which files land")
        j.add_argument("output")
        if name in ("landed_receipts_stream", "ingest_export_stream"):
            j.add_argument("quarantine")
        if name != "ingest_export_stream":
            j.add_argument("--format", default="csv", choices=["csv", "parquet"])
        j.add_argument("checkpoint")
        j.add_argument("--keep-running", action="store_true",
                       help="wait for more files instead of stopping after those that have landed")
    return p


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Starts the stream that the arguments name and waits until it ends."""
    once = not args.keep_running
    if args.job == "ingest_export_stream":
        query = streaming.ingest_export_stream(streaming.export_file_stream(spark, args.landing), args.output,
                                               args.quarantine, args.checkpoint, available_now=once)
    elif args.job == "scoring_stream":
        receipts = streaming.log_stream(spark, args.landing, SCORING_SCHEMA, args.format)
        query = streaming.scoring_stream(receipts, coefficients(load_model(spark, args.model)), args.output,
                                         args.checkpoint, available_now=once)
    elif args.job == "landed_receipts_stream":
        receipts = streaming.log_stream(spark, args.landing, LANDINGS_SCHEMA, args.format)
        query = streaming.landed_receipts_stream(receipts, coefficients(load_model(spark, args.model)), args.output,
                                                 args.quarantine, args.checkpoint, available_now=once)
    else:
        start, schema = LOG_STREAMS[args.job]
        query = start(streaming.log_stream(spark, args.landing, schema, args.format), args.output,
                      args.checkpoint, available_now=once)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"couponlens-{args.job}").getOrCreate()
    if args.job == "coupon_usage":
        jobs.coupon_usage_job(spark, args.input, args.output, args.format)
    elif args.job == "merchant_consumption":
        jobs.merchant_consumption_job(spark, args.input, args.output, args.format)
    elif args.job == "coupon_period_distribution":
        jobs.coupon_period_distribution_job(spark, args.input, args.output, args.format,
                                            not args.many_files)
    elif args.job == "merchant_positive_ratio":
        jobs.merchant_positive_ratio_job(spark, args.input, args.output, args.format,
                                         not args.many_files)
    elif args.job == "predict_redemption":
        jobs.predict_redemption_job(spark, args.offline, args.scoring, args.output, args.format,
                                    args.seed)
    elif args.job == "fit_model":
        jobs.fit_model_job(spark, args.offline, args.model, args.format)
    elif args.job == "select_model":
        jobs.select_model_job(spark, args.offline, args.scoring, args.online, args.output, args.format)
    elif args.job == "score_receipts":
        jobs.score_receipts_job(spark, args.model, args.scoring, args.output, args.format,
                                not args.many_files)
    elif args.job == "ingest_export":
        jobs.ingest_export_job(spark, args.input, args.output)
    elif args.job == "data_quality":
        jobs.data_quality_job(spark, args.online, args.offline, args.scoring, args.output)
    else:
        _run_stream(spark, args)


if __name__ == "__main__":
    main()
