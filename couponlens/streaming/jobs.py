"""Streaming jobs: running counts, daily windows, export ingest and scoring.

Running counts use Spark's stateful streaming aggregation: the per-key
counts live in the checkpoint's state store, and each micro-batch emits
only the keys it changed (``update`` mode).  Those rows replace the keys'
rows in a result (:mod:`couponlens.sinks.changes`) that holds each micro-batch's
rows apart, so a batch replayed after a restart replaces its own output.  Every job returns its ``StreamingQuery``; ``available_now`` runs
what has landed and stops, otherwise the job keeps polling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from couponlens.functions import is_present, parse_day
from couponlens.model.features import scoring_features
from couponlens.model.fit import score_columns
from couponlens.operators import consumption as cons
from couponlens.operators import receipts as rec
from couponlens.sinks.changes import claim, gather, write_batch
from couponlens.sources.export_lines import number_lines, parse_lines, reject_lines

PREDICTION_COLUMNS = ("user_id", "merchant_id", "coupon_id", "date_received", "use_prob",
                      "prediction")
#: Micro-batches after which the rows still valid are gathered, so that readers skip older ones.
GATHER_EVERY = 64


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def keyed_state_to_table(counts: DataFrame, keys: Sequence[str], table: str, checkpoint: str,
                         available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Runs a streaming aggregation, adding the rows that each micro-batch changed to ``table``.

    :func:`couponlens.sinks.changes.read_latest` gives the current result.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        claim(batch.sparkSession, table)
        if batch_id and batch_id % GATHER_EVERY == 0:
            gather(batch.sparkSession, table, keys, batch_id)
        write_batch(batch, table, batch_id)

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    if name:
        writer = writer.queryName(name)
    return _start(writer, available_now)


def coupon_usage_stream(online: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keeps ``(coupon_id, uses)`` of the arriving online rows in ``table``."""
    return keyed_state_to_table(cons.coupon_usage(online), ["coupon_id"], table, checkpoint,
                                available_now, "coupon_usage")


def merchant_consumption_stream(online: DataFrame, table: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Keeps per-merchant negative, normal and positive counts in ``table``."""
    return keyed_state_to_table(cons.merchant_consumption(online), ["merchant_id"], table,
                                checkpoint, available_now, "merchant_consumption")


def coupon_period_counts_stream(offline: DataFrame, table: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Keeps early, mid, late and total redemptions per coupon in ``table``."""
    redeemed = rec.redeemed_rows(offline.select("coupon_id", "date"))
    return keyed_state_to_table(rec.period_counts(redeemed), ["coupon_id"], table, checkpoint,
                                available_now, "coupon_period_counts")


def _used_day_rows(online: DataFrame) -> DataFrame:
    """Online rows with a present coupon and a valid use day ``used_on``."""
    return (online.where(is_present("coupon_id", True))
            .withColumn("used_on", parse_day(F.col("date")))
            .where(F.col("used_on").isNotNull()))


def daily_redemptions_stream(online: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keeps redemptions per (use day, coupon) in ``table``; no row is ever too late.

    The state is one count per day and coupon, so distinct coupons per day
    stay exact; :func:`daily_totals` turns the table into the daily report.
    """
    per_coupon = (_used_day_rows(online.select("coupon_id", "date"))
                  .groupBy("used_on", "coupon_id").agg(F.count(F.lit(1)).alias("redemptions")))
    return keyed_state_to_table(per_coupon, ["used_on", "coupon_id"], table, checkpoint,
                                available_now, "daily_redemptions")


def daily_totals(per_coupon: DataFrame) -> DataFrame:
    """``(used_on, redemptions, coupons)`` from per-day, per-coupon counts."""
    return per_coupon.groupBy("used_on").agg(
        F.sum("redemptions").cast("long").alias("redemptions"),
        F.count(F.lit(1)).alias("coupons"))


def windowed_redemptions_stream(online: DataFrame, output: str, checkpoint: str,
                                lateness: str = "3 days",
                                available_now: bool = True) -> StreamingQuery:
    """Appends one row per closed use day: ``(used_on, redemptions, coupons_est)``.

    The event time is the use day at UTC midnight, so the daily windows are
    calendar days whatever the session time zone.  A day is emitted once the watermark
    (largest day seen minus ``lateness``) has passed its end; rows for a day
    already behind the watermark are dropped.  State holds only open days.
    """
    day_start = F.timestamp_seconds(F.unix_date(F.col("used_on")).cast("long") * F.lit(86400))
    rows = (_used_day_rows(online.select("coupon_id", "date"))
            .withColumn("event_time", day_start)
            .withWatermark("event_time", lateness))
    daily = (rows.groupBy(F.window("event_time", "1 day").alias("day"))
             .agg(F.count(F.lit(1)).alias("redemptions"),
                  F.approx_count_distinct("coupon_id").alias("coupons_est")))
    day_number = F.floor(F.unix_seconds(F.col("day.start")) / F.lit(86400)).cast("int")
    out = daily.select(F.date_from_unix_date(day_number).alias("used_on"), "redemptions",
                       "coupons_est")
    writer = (out.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output))
    return _start(writer, available_now)


def ingest_export_stream(tagged: DataFrame, table: str, quarantine: str, checkpoint: str,
                         keep: tuple[str, ...] = ("file_name", "line_no"),
                         available_now: bool = True) -> StreamingQuery:
    """Appends parsed export lines to ``table`` and rejected ones to ``quarantine``.

    ``tagged`` is :func:`couponlens.streaming.export_file_stream`.  Each
    micro-batch numbers its files' lines, then writes into its own
    ``batch_id=<n>`` folder of both outputs in overwrite mode, so a batch
    replayed after a restart replaces its own earlier output instead of
    adding to it.  Both folders belong to the checkpoint: a new one needs
    new folders and is refused on used ones.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        claim(batch.sparkSession, table)
        claim(batch.sparkSession, quarantine)
        lines = number_lines(batch).persist()
        try:
            write_batch(parse_lines(lines, keep=keep), table, batch_id)
            write_batch(reject_lines(lines, keep=keep), quarantine, batch_id)
        finally:
            lines.unpersist()

    writer = tagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now)


def scoring_stream(scoring: DataFrame, weights: dict[str, float], output: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Scores arriving receipts with fixed model weights and appends predictions.

    Scoring is a column expression, so this is a stateless append to a
    Parquet sink whose commit log gives exactly-once output.
    """
    rows = scoring_features(scoring, keep=["date_received"])
    scored = rows.select("*", *score_columns(weights)).select(*PREDICTION_COLUMNS)
    writer = (scored.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output))
    return _start(writer, available_now)


def landed_receipts_stream(landings: DataFrame, weights: dict[str, float], predictions: str,
                           quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Scores receipts that land in numbered batches and quarantines the others with a reason.

    Both outputs name a row's landing batch in ``landing_id``.  They belong to
    the checkpoint, like those of :func:`ingest_export_stream`, so every receipt
    ends up in one of them once, however often the job is stopped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        claim(batch.sparkSession, predictions)
        claim(batch.sparkSession, quarantine)
        rows = batch.withColumnRenamed("batch_id", "landing_id")
        scored = scoring_features(rows, keep=["date_received", "landing_id"]).select("*", *score_columns(weights))
        write_batch(scored.select("landing_id", *PREDICTION_COLUMNS), predictions, batch_id)
        write_batch(rec.unscorable_rows(rows, keep=["landing_id"]), quarantine, batch_id)

    writer = landings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now)


def landing_balance(landings: DataFrame, predictions: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per landing batch, whether each of its receipts was either scored or quarantined."""
    rows = (landings.select("batch_id", F.lit("landed").alias("what"))
            .union(predictions.select("landing_id", F.lit("scored")))
            .union(quarantine.select("landing_id", "reason")))
    reasons = ("no_coupon", "no_receipt_date", "bad_receipt_date")
    counts = rows.groupBy("batch_id").agg(
        *[F.count_if(F.col("what") == what).alias(what) for what in ("landed", "scored", *reasons)])
    quarantined = sum((F.col(reason) for reason in reasons[1:]), F.col(reasons[0]))
    return counts.select("batch_id", "landed", "scored", quarantined.alias("quarantined"), *reasons,
                         (F.col("landed") == F.col("scored") + quarantined).alias("balanced"))
