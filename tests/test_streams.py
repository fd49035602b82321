"""Running counts survive a stop and refuse another checkpoint; daily windows drop late rows."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from couponlens import streaming as st
from couponlens.__main__ import main
from couponlens.schemas import LANDINGS_SCHEMA, ONLINE_SCHEMA
from couponlens.sinks.changes import read_latest, write_batch
from couponlens.streaming import jobs


def _land(spark, folder, name, coupons):
    rows = [(n, 1, 2, coupon, "0.9", "20160101", "20160102") for n, coupon in enumerate(coupons)]
    spark.createDataFrame(rows, ONLINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/landing/{name}")


def _run(spark, folder, checkpoint="checkpoint"):
    stream = st.log_stream(spark, f"{folder}/landing/*", ONLINE_SCHEMA)
    st.coupon_usage_stream(stream, f"{folder}/table", f"{folder}/{checkpoint}").awaitTermination()
    return {r.coupon_id: r.uses for r in read_latest(spark, f"{folder}/table", ["coupon_id"]).collect()}


def test_a_replayed_batch_changes_nothing(spark, scratch):
    _land(spark, scratch, "a", ["c1", "c1", "c2"])
    assert _run(spark, scratch) == {"c1": 2, "c2": 1}
    _land(spark, scratch, "b", ["c2", "c3"])
    assert _run(spark, scratch) == {"c1": 2, "c2": 2, "c3": 1}
    commits = Path(scratch, "checkpoint", "commits")
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for path in (last, commits / f".{last.name}.crc"):
        if path.exists():
            os.remove(path)
    assert _run(spark, scratch) == {"c1": 2, "c2": 2, "c3": 1}


def test_readers_skip_batches_whose_rows_were_gathered(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "GATHER_EVERY", 2)
    for name, coupons in (("a", ["c1", "c2"]), ("b", ["c1"]), ("c", ["c3"]), ("d", ["c3", "c2"])):
        _land(spark, scratch, name, coupons)
        found = _run(spark, scratch)
    assert found == {"c1": 2, "c2": 2, "c3": 2}
    for batch_id in (0, 1):  # a made-up row shows whether older batches are still read
        write_batch(spark.createDataFrame([("c9", 9)], "coupon_id string, uses long"), f"{scratch}/table", batch_id)
    assert {r.coupon_id: r.uses for r in read_latest(spark, f"{scratch}/table", ["coupon_id"]).collect()} == found


def test_a_new_checkpoint_needs_a_new_table(spark, scratch):
    _land(spark, scratch, "a", ["c1", "c2"])
    before = _run(spark, scratch)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        _run(spark, scratch, "new-checkpoint")
    assert _run(spark, scratch) == before


def test_windows_count_rows_within_the_lateness_and_drop_later_ones(spark, scratch):
    # each file lands after the one before it was processed; 10 January closes all days up to the 6th
    for name, days in (("a", ["0101", "0101", "0108", "0110"]), ("b", ["0101", "0102", "0108"]), ("c", ["0120"])):
        rows = [(n, 1, 2, "c1", "0.9", "20160101", f"2016{day}") for n, day in enumerate(days)]
        spark.createDataFrame(rows, ONLINE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/{name}")
        stream = st.log_stream(spark, f"{scratch}/landing/*", ONLINE_SCHEMA)
        st.windowed_redemptions_stream(stream, f"{scratch}/out", f"{scratch}/checkpoint",
                                       lateness="3 days").awaitTermination()
    found = {r.used_on: r.redemptions for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert found == {date(2016, 1, 1): 2, date(2016, 1, 8): 2, date(2016, 1, 10): 1}


def test_streams_run_from_the_command_line(spark, scratch):
    # ids that are no numbers stay; the rows are made up for the test
    rows = [("u7", "m1", "2", "c1", "0.9", "20160101", "20160102"), ("u8", "m1", "2", "c1", "0.9", "20160101", None)]
    (spark.createDataFrame(rows, ", ".join(f"{name} string" for name in ONLINE_SCHEMA.names)).coalesce(1)
     .write.option("header", True).option("nullValue", "null").csv(f"{scratch}/landing"))
    main(["merchant_consumption_stream", f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"])
    found = read_latest(spark, f"{scratch}/table", ["merchant_id"]).first()
    assert (found.merchant_id, found.negative, found.normal, found.positive) == ("m1", 1, 0, 1)
    (spark.createDataFrame([(",".join(rows[0]),)], "value string").coalesce(1).write.text(f"{scratch}/exports"))
    main(["ingest_export_stream", f"{scratch}/exports", f"{scratch}/rows", f"{scratch}/rejects", f"{scratch}/progress"])
    assert spark.read.parquet(f"{scratch}/rows").count() == 1


def test_landed_receipts_are_scored_or_quarantined_once(spark, scratch):
    # made up for the test: two batches, one of them in both files; the job stops between the files
    weights = {"intercept": 0.0, "discount_rate": 1.0, "distance": 0.0, "receive_weekday": 0.0}
    waves = [[(1, 7, 3, "c1", "0.9", "1", "20160701"), (1, 7, 3, None, "0.9", "1", "20160701")],
             [(1, 7, 3, "c1", "0.9", "1", "20160701"), (2, 8, 3, "c1", "0.9", "1", "20160799"), (2, 8, 3, "c1", "0.9", "1", None)]]
    for wave in waves:
        spark.createDataFrame(wave, LANDINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landings")
        st.landed_receipts_stream(st.log_stream(spark, f"{scratch}/landings", LANDINGS_SCHEMA), weights, f"{scratch}/scored",
                                  f"{scratch}/rejected", f"{scratch}/progress").awaitTermination()
    found = st.landing_balance(*(spark.read.parquet(f"{scratch}/{name}") for name in ("landings", "scored", "rejected")))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 3, 2, 1, 1, 0, 0, True), (2, 2, 0, 2, 0, 1, 1, True)]
