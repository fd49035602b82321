"""Reports whose work for each task stays small as the logs grow; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from couponlens.plans import customers, online
from couponlens.schemas import OFFLINE_SCHEMA, ONLINE_SCHEMA


@pytest.fixture
def visits(spark, scratch):
    """Customers 0 to 99 buy from two shops of five each, online and in shops."""
    rows = [(user, (user + step) % 5) for user in range(100) for step in (0, 1)]
    for name, schema in (("online_log", ONLINE_SCHEMA), ("offline_log", OFFLINE_SCHEMA)):
        spark.createDataFrame(rows, "user_id long, merchant_id long").select(*[
            F.col(c) if c in ("user_id", "merchant_id") else F.lit("20160105" if c == "date" else None).cast(schema[c].dataType).alias(c)
            for c in schema.names]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_customers_are_counted_in_many_tasks(spark, visits):
    found = online.user_online_consumption(spark, visits).withColumn("task", F.spark_partition_id()).collect()
    assert {tuple(r)[1:5] for r in found} == {(0, 2, 0, 2)} and len(found) == 100
    assert len({r.task for r in found}) > 4


def test_customers_get_recommendations_in_many_tasks(spark, visits):
    found = customers.shop_recommendations(spark, visits).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.user_id for r in found}) == 100 and len({r.task for r in found}) > 4
