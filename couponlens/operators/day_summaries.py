"""Distinct users for any range of days, from one stored summary for each day.

A summary is a mergeable sketch of the users of a key's day.  A user of several days counts
once when the summaries of those days are merged, so a range needs no look at the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of the sketch size: an error of about 1%, and none up to several hundred users.
SKETCH_BITS = 14


def daily_users(rows: DataFrame, key: str, day: str, user: str) -> DataFrame:
    """``key, day, users``: the summary of each key's users of each day."""
    return rows.groupBy(key, F.col(day).alias("day")).agg(F.hll_sketch_agg(user, SKETCH_BITS).alias("users"))


def distinct_users(summaries: DataFrame, key: str, ranges: Sequence[tuple[date, date]]) -> DataFrame:
    """``key, first_day, last_day, users_est`` for every range (both ends included) in which the key has users.

    Days that belong to the same ranges are merged first, so each summary is read once however many
    ranges hold it.
    """
    edges = sorted({edge for first, last in ranges for edge in (first, last + timedelta(days=1))})
    if not edges:
        return summaries.select(key, F.col("day").alias("first_day"), F.col("day").alias("last_day"),
                                F.lit(0).cast("long").alias("users_est")).limit(0)
    stretch = F.size(F.filter(F.lit(edges), lambda edge: edge <= F.col("day")))
    merged = (summaries.where(F.col("day").between(edges[0], edges[-1])).groupBy(key, stretch.alias("stretch"))
              .agg(F.hll_union_agg("users").alias("users")))
    parts = [(first, last, n) for first, last in sorted(set(ranges)) for n, edge in enumerate(edges, 1) if first <= edge <= last]
    held = summaries.sparkSession.createDataFrame(parts, "first_day date, last_day date, stretch int")
    return (merged.join(F.broadcast(held), "stretch").groupBy(key, "first_day", "last_day")  # as small as the ranges asked for
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_est")))
