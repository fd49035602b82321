"""How long coupons stay unused, when some were only observed for a while."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unused_share(durations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The product-limit estimate of the share still unused after each day.

    ``durations`` has ``keys``, ``day`` and ``is_used``: on that day the coupon was
    used, or it was last seen unused.  One row for each day with a use: ``at_risk``
    (coupons unused until then and still observed), ``used`` and
    ``unused_share``.  Coupons are counted by day first, so the windows hold one row for
    each day, however many coupons a key has.
    """
    days = durations.groupBy(*keys, "day").agg(F.count_if("is_used").alias("used"), F.count("*").alias("_left"))
    onwards = Window.partitionBy(*keys).orderBy(F.desc("day"))
    at_risk = days.withColumn("at_risk", F.sum("_left").over(onwards)).where(F.col("used") > 0)
    until = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select(*keys, "day", "at_risk", "used",
                          F.product(1 - F.col("used") / F.col("at_risk")).over(until).alias("unused_share"))
