"""Train/validation splits of the labelled receipts.

:func:`random_split` is a seeded, unstratified 80/20 split done in one pass
(one uniform draw per row), so every row lands on exactly one side.  Like
``randomSplit`` it depends on how the input is partitioned.

:func:`keyed_split` does not: a row's side comes from the MD5 of its
identifiers, so repeated rows land together and the split is the same on a
laptop and on a thousand executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TRAIN_SHARE = 0.8


def random_split(df: DataFrame, train: float = TRAIN_SHARE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``side`` = train or validation from a seeded uniform draw."""
    return (df.withColumn("_u", F.rand(seed))
            .withColumn("side", F.when(F.col("_u") < train, F.lit("train")).otherwise(F.lit("validation")))
            .drop("_u"))


def split_key(seed: int = DEFAULT_SEED) -> Column:
    """``seed|user|merchant|coupon|yyyyMMdd`` identifying a receipt."""
    return F.concat_ws("|", F.lit(str(seed)), F.col("user_id").cast("string"),
                       F.col("merchant_id").cast("string"), F.col("coupon_id"),
                       F.date_format("received_on", "yyyyMMdd"))


def split_bucket(seed: int = DEFAULT_SEED) -> Column:
    """First 8 hex digits of the key's MD5 as an unsigned integer, modulo 100."""
    head = F.substring(F.md5(split_key(seed)), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(100)).cast("int")


def keyed_split(df: DataFrame, train: float = TRAIN_SHARE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``bucket`` (0..99) and ``side``: train when bucket < 100 * train."""
    cut = int(round(train * 100))
    return (df.withColumn("bucket", split_bucket(seed))
            .withColumn("side", F.when(F.col("bucket") < cut, F.lit("train"))
                        .otherwise(F.lit("validation"))))
