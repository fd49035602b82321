"""The keyed table merges each batch once, whatever is repeated."""

from __future__ import annotations

from couponlens.sinks.keyed_table import add_counts, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_add_counts_sums_and_inserts_once(spark, scratch):
    path = f"{scratch}/t"
    a = spark.createDataFrame([("m1", 1, 2), ("m2", 3, 0)], "k string, x long, y long")
    b = spark.createDataFrame([("m2", 1, 1), ("m3", 0, 5)], "k string, x long, y long")
    assert add_counts(spark, path, a, ["k"], "A")
    assert add_counts(spark, path, b, ["k"], "B")
    assert not add_counts(spark, path, b, ["k"], "B")
    assert _rows(read_table(spark, path)) == [("m1", 1, 2), ("m2", 4, 1), ("m3", 0, 5)]
