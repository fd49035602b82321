"""Bounded-memory approximate aggregates.

* Distinct counts use Spark's HyperLogLog sketch aggregate
  (``hll_sketch_agg``): each task keeps one small sketch per group and the
  sketches are unioned after the shuffle.  Small sets stay in the sketch's
  exact list mode, so counts up to a few hundred are exact.
* Quantiles use ``percentile_approx`` (a mergeable Greenwald-Khanna
  summary); the answer is always a value that occurs in the group.
* Heavy hitters use Spark's ``approx_top_k``: each task keeps a fixed number of
  counters, and the sketches are merged after the shuffle.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the number of HyperLogLog buckets: relative standard error
# 1.04 / sqrt(2 ** 14), about 0.8%.
HLL_LG_K = 14

# Counts of heavy items fall short by less than one in so many rows.
HEAVY_COUNTERS = 20_000


def approx_distinct(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``c`` in a group.

    Hashes are counted, since the sketch itself passes over empty strings.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_k))


def approx_quantiles(c: Column | str, probs: list[float], accuracy: int = 10000) -> Column:
    """Array of values at ranks ``probs`` (rank error at most ``1/accuracy``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(c, probs, accuracy)


def heavy_hitters(items: DataFrame, item_col: str, min_share: float = 0.01,
                  k: int = HEAVY_COUNTERS) -> DataFrame:
    """Items holding at least ``min_share`` of all rows, in one pass.

    Returns ``(item_col, uses_est, share_est)``.  Every item at or above
    ``min_share`` is reported; estimates never exceed the true count and fall
    short by at most ``N / (k + 1)``, so reported items hold at least
    ``min_share - 1 / (k + 1)`` of the rows.
    """
    at_most = 2 * ceil(1 / min_share)
    # the sketch overestimates by at most 3.5 / counters of all rows
    top = F.expr(f"approx_top_k(_item, {at_most}, {max(at_most, 4 * (k + 1))})")
    slack = F.col("n") / (k + 1)
    return (items.select(F.col(item_col).cast("string").alias("_item"))
            .agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
            .select("n", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.col("n") * min_share)
            .select(F.col("t.item").alias(item_col),
                    F.ceil(F.col("t.count") - slack).cast("long").alias("uses_est"), "n")
            .select(item_col, "uses_est", (F.col("uses_est") / F.col("n")).alias("share_est")))
