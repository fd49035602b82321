"""Features of the 15-day redemption model.

One function serves training (offline log, with a label) and scoring (July
receipts, no use date), so the same raw values always give the same
features.  The three features, in vector order:

* ``discount_rate``: fraction of the price paid (``a:b`` gives
  ``(a - b) / a``, a plain number is itself, anything else 0.0);
* ``distance``: distance band from user to shop, -1.0 when missing;
* ``receive_weekday``: weekday of receipt, Sunday 1 .. Saturday 7.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.functions import discount_paid_fraction, distance_value, receive_weekday
from couponlens.operators.receipts import received_rows, with_labels
from couponlens.schemas import FEATURES

IDS = ("user_id", "merchant_id", "coupon_id")


def with_features(receipts: DataFrame) -> DataFrame:
    """Adds the three features to rows that have ``received_on``."""
    return (receipts
            .withColumn("discount_rate", discount_paid_fraction("discount_rate"))
            .withColumn("distance", distance_value("distance"))
            .withColumn("receive_weekday", receive_weekday("received_on")))


def build_features(log: DataFrame, labelled: bool) -> DataFrame:
    """One row per usable receipt: ids, ``received_on``, [label,] features.

    Usable means a coupon and a valid receipt date; repeats are kept.
    """
    rows = received_rows(log)
    cols = [*IDS, "received_on"]
    if labelled:
        rows = with_labels(rows)
        cols.append("label")
    return with_features(rows).select(*cols, *FEATURES)


def redemption_features(offline: DataFrame) -> DataFrame:
    """Labelled feature table of the offline log."""
    return build_features(offline, labelled=True)


def scoring_features(scoring: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unlabelled feature table of the scoring log.

    ``keep`` names further columns of the log to carry along unchanged, such as
    the ``date_received`` text that prediction tables copy.
    """
    rows = with_features(received_rows(scoring))
    return rows.select(*IDS, "received_on", *keep, *FEATURES)


def feature_array(df: DataFrame) -> DataFrame:
    """``(label, features)`` with the features as an ordered double array."""
    return df.select("label", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"))
