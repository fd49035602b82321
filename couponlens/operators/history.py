"""What was known about a user, shop or coupon before a given day.

Events are first counted per key and day, so the window that adds up earlier
days holds one row per day of the calendar, however many events a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENTS = ("receipts", "redeemed", "purchases")


def event(day: Column | str, kind: str | None = None) -> Column:
    """One event of ``kind`` on a day; without a kind, a day to know the history of, as are days with a receipt."""
    day = F.col(day) if isinstance(day, str) else day
    return F.struct(day.alias("day"), *[F.lit(int(kind == name)).alias(name) for name in EVENTS],
                    F.lit(kind in (None, "receipts")).alias("asked"))


def daily_events(rows: DataFrame, key: str, *events: Column) -> DataFrame:
    """Rows ``key``, ``day`` and one column per kind; events without a day are left out."""
    each = F.explode(F.array(*events)) if len(events) > 1 else events[0]
    return (rows.select(key, each.alias("_event")).select(key, "_event.*")
            .where(F.col("day").isNotNull() & F.col(key).isNotNull()))


def known_before(events: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and ``day`` to know the history of: how many events of each kind came on earlier days.

    ``last_receipt`` is the latest earlier day with a receipt.  Most days of a long log have purchases only; they are
    counted, but have no row.
    """
    daily = events.groupBy(key, "day").agg(*[F.sum(name).alias(name) for name in EVENTS], F.max("asked").alias("asked"))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        key, "day", "asked", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in EVENTS],
        F.max(F.when(F.col("receipts") > 0, F.col("day"))).over(earlier).alias("last_receipt")).where("asked").drop("asked")
