"""Distributed running totals over a global order.

A running total over a whole table is the one place a naive plan collapses
into a single task (a window with no partition key).  Here the table is
range-partitioned on the order key, each partition's total is computed,
the partition offsets come from the small per-partition table (one row per
partition, so its size is bounded by the partition count, never by the
data) and each partition then sums locally.  The range-partitioned input is
checkpointed to the session's checkpoint folder, so it is computed once and
both branches read the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlens.session import checkpoint_root


def running_total_before(df: DataFrame, order_col: str, value_col: str,
                         out_col: str = "before", partitions: int | None = None) -> DataFrame:
    """Adds ``out_col`` = sum of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be unique in ``df`` (aggregate first).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(n, F.col(order_col))
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_pid").agg(F.sum(value_col).alias("_part_total"))
    preceding = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_part_total").over(preceding), F.lit(0))
                            .alias("_offset"))
    local = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, F.col("_offset") + F.coalesce(F.sum(value_col).over(local), F.lit(0)))
            .drop("_pid", "_offset"))
