"""The latest earlier event of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, key: str, day: str) -> DataFrame:
    """``rows`` with ``latest``: the event of the same ``key`` on the latest day before ``day``.

    ``events`` has ``key``, ``day`` and ``event``, a struct; of several on a day the smallest counts.  Days that are asked
    for and days with events form one ordered list for each key, which holds at most two rows for each
    day of the calendar, so no event is compared with any row.
    """
    happened = events.where("event is not null").groupBy(key, "day").agg(F.min("event").alias("event"))
    asked = rows.select(key, F.col(day).alias("day")).distinct().withColumn("event", F.lit(None).cast(happened.schema["event"].dataType))
    # nulls come first, so a day that is asked for stands before the event of that day and after all earlier ones
    earlier = Window.partitionBy(key).orderBy("day", "event").rowsBetween(Window.unboundedPreceding, -1)
    found = happened.union(asked).withColumn("latest", F.last("event", ignorenulls=True).over(earlier))
    known = found.where("event is null and latest is not null").select(key, F.col("day").alias(day), "latest")
    return rows.join(known, [key, day], "left")
