"""Streams over rows that say when they landed, read in the order of landing.

Time is counted in landing days.  It moves on with every row that lands, also with those that do
not count, so a result is final as soon as no row that counts can still come.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from couponlens.functions import REDEMPTION_WINDOW_DAYS, is_present, parse_day
from couponlens.operators.sketches import approx_distinct
from couponlens.sinks.changes import BATCH, claim, write_batch
from couponlens.streaming.jobs import _start

#: A receipt or use counts when it lands so many days after its date or earlier.
SHOP_DAYS_TO_LAND = 7
KEYS = ("user_id", "merchant_id", "coupon_id")
#: Rows carried from one micro-batch to the next: open receipts, and uses that may still find one.
OPEN = "user_id long, merchant_id long, coupon_id string, kind string, day int, landed int, copies long"


def midnight(day: Column) -> Column:
    """The day's first moment in UTC, so that days are the same in every time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400))


def reason_aside(days_to_land: int = SHOP_DAYS_TO_LAND) -> Column:
    """Why a landed receipt or use does not count: no_coupon, bad_date or late; NULL if it does."""
    day = parse_day("date")
    return (F.when(F.col("coupon_id").isNull(), "no_coupon").when(day.isNull(), "bad_date")
            .when(F.datediff(F.to_date("landed_at"), day) > days_to_land, "late"))


def set_aside_stream(landings: DataFrame, quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends the landed receipts and uses that do not count to ``quarantine``, with the reason."""
    rows = landings.where(F.col("event").isin("receipt", "use")).withColumn("reason", reason_aside())
    writer = (rows.where(F.col("reason").isNotNull()).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", quarantine))
    return _start(writer, available_now)


def outcomes(rows: DataFrame, today: int | None) -> DataFrame:
    """Receipts and uses that count, each once for its day and landing day, with what is known of them ``today``.

    ``label`` is 1 or 0 for receipts whose outcome is known, and ``known`` the landing day that settled it.  ``waits``
    holds for receipts still open and for uses that a receipt still to land may belong to.
    """
    equal = rows.where("kind is not null").groupBy(*KEYS, "kind", "day", "landed").agg(F.sum("copies").alias("copies"))
    # a key has few of these: days times the days that a row may take to land
    event = F.struct("kind", "day", "landed", "copies")
    by_key = equal.groupBy(*KEYS).agg(F.collect_list(event).alias("events"), F.collect_list(
        F.when(F.col("kind") == "use", F.struct("day", "landed"))).alias("uses"))
    found = by_key.select(*KEYS, "uses", F.explode("events").alias("event")).select(*KEYS, "uses", "event.*")
    belongs = F.filter("uses", lambda use: (use.day - F.col("day")).between(0, REDEMPTION_WINDOW_DAYS))
    used = F.when(F.col("kind") == "receipt", F.array_min(F.transform(belongs, lambda use: F.greatest(use.landed, F.col("landed")))))
    last_landing = F.col("day") + REDEMPTION_WINDOW_DAYS + SHOP_DAYS_TO_LAND
    unused = (F.col("kind") == "receipt") & (last_landing < F.lit(today))
    return found.withColumn("used", used).select(
        *KEYS, "kind", "day", "landed", "copies", F.when(F.col("used").isNotNull(), 1).when(unused, 0).alias("label"),
        F.coalesce("used", last_landing + 1).alias("known")).withColumn(
        "waits", F.col("label").isNull() & ((F.col("kind") == "receipt") | (F.col("day") + SHOP_DAYS_TO_LAND >= F.lit(today))))


def receipt_label_stream(landings: DataFrame, labels: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Adds each coupon receipt to ``labels`` once, as soon as it is known whether the coupon was redeemed in time.

    ``landings`` holds receipts and uses as they land.  The label is 1 once a use up to 15 days after the receipt has
    landed, and 0 once none can count any more.  Columns: ``user_id``, ``merchant_id``, ``coupon_id``, ``received_on``,
    ``label`` and ``known_on``, the landing day that settled it.  Rows that :func:`set_aside_stream` takes have no part.

    Every micro-batch writes its labels to a folder of its own, and what is still open beside the checkpoint's progress,
    where the next one takes it up; closed receipts are not carried on.  A batch that runs again after a stop replaces both.
    Folders of open rows before the last two are not read again; deleting them is left to whoever keeps the checkpoint.
    """
    kind = F.when(reason_aside().isNull() & F.col("event").isin("receipt", "use"), F.col("event"))
    # rows that do not count stay in the stream, since time moves on with them too
    rows = landings.select(*KEYS, kind.alias("kind"), F.unix_date(parse_day("date")).alias("day"),
                           F.unix_date(F.to_date("landed_at")).alias("landed"), F.lit(1).cast("long").alias("copies"))
    waiting = os.path.join(checkpoint, "open_receipts")

    def settle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        claim(spark, labels)
        if batch_id:
            batch = batch.union(spark.read.schema(OPEN).parquet(os.path.join(waiting, f"{BATCH}={batch_id - 1}")))
        today = batch.agg(F.max("landed")).first()[0]
        found = outcomes(batch, today).persist()
        try:
            copies = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
            write_batch(found.where("label is not null").select("*", copies).select(
                *KEYS, F.date_from_unix_date("day").alias("received_on"), "label", F.date_from_unix_date("known").alias("known_on")),
                labels, batch_id)
            still_open = found.where("waits").select(*batch.columns)
            clock = spark.range(1).select(  # a row that only moves time on
                *[F.lit(today if name == "landed" else None).cast(kind).alias(name) for name, kind in still_open.dtypes])
            write_batch(still_open.union(clock), waiting, batch_id)
        finally:
            found.unpersist()

    return _start(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(settle), available_now)


def closed_days_stream(landings: DataFrame, output: str, checkpoint: str, lateness: int = 3,
                       available_now: bool = True) -> StreamingQuery:
    """Appends one row for each closed day of use: ``used_on``, ``redemptions`` and ``coupons_est``.

    A day closes when a row lands more than ``lateness`` days after it; redemptions that land
    later than that are dropped.  State holds only open days.
    """
    landed_on, used_on = F.to_date("landed_at"), parse_day("date")
    counts = is_present("coupon_id", True) & used_on.isNotNull() & (F.datediff(landed_on, used_on) <= lateness)
    # each row moves time on to its landing day, and counts on its day of use
    times = F.array(F.struct(midnight(landed_on).alias("event_time"), F.lit(None).cast("string").alias("coupon_id")),
                    F.when(counts, F.struct(midnight(used_on).alias("event_time"), F.col("coupon_id"))))
    rows = (landings.select(F.explode(F.array_compact(times)).alias("t")).select("t.*")
            .withWatermark("event_time", f"{lateness} days"))
    daily = rows.groupBy(F.window("event_time", "1 day").alias("day")).agg(
        F.count("coupon_id").alias("redemptions"), approx_distinct("coupon_id").alias("coupons_est"))
    day_number = F.floor(F.unix_seconds(F.col("day.start")) / F.lit(86400)).cast("int")
    out = daily.where(F.col("redemptions") > 0).select(
        F.date_from_unix_date(day_number).alias("used_on"), "redemptions", "coupons_est")
    writer = out.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    return _start(writer, available_now)
