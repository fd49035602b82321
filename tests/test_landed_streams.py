"""Streams over rows that say when they landed; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from couponlens import streaming as st
from couponlens.schemas import ONLINE_LANDINGS_SCHEMA, SHOP_LANDINGS_SCHEMA
from couponlens.streaming.landed import OPEN, outcomes


def land(spark, folder, rows, schema, batches, jobs):
    """Lands rows in the given number of files, running and resuming the jobs after each."""
    rows = sorted(rows, key=lambda r: r[0])
    for n in range(batches):
        part = rows[n * len(rows) // batches:(n + 1) * len(rows) // batches]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{folder}/landing/{n:03d}")
        for job in jobs:
            job(st.log_stream(spark, f"{folder}/landing/*", schema)).awaitTermination()


def shop(landed, event, coupon, day, user=1):
    return datetime.fromisoformat(f"2016-{landed}T09:00:00"), event, user, 5, coupon, f"2016{day}"


SHOP_ROWS = [
    shop("01-03", "receipt", "used", "0101"), shop("01-03", "receipt", "used", "0101"), shop("01-10", "use", "used", "0105"),
    shop("01-12", "use", "used", "0106"), shop("01-20", "receipt", "used", "0120"),  # after both uses: open, then unused
    shop("01-02", "use", "early use", "0102"), shop("01-08", "receipt", "early use", "0101"),
    shop("01-05", "receipt", "too late", "0105"), shop("01-21", "use", "too late", "0121"),
    shop("01-05", "receipt", "last day", "0105"), shop("01-27", "use", "last day", "0120"),
    shop("01-05", "receipt", "lost use", "0105"), shop("01-28", "use", "lost use", "0120"),
    shop("01-30", "receipt", "open", "0130"), shop("01-15", "receipt", "landed late", "0101"),
    shop("02-12", "click", None, None), shop("01-06", "receipt", None, "0106"), shop("01-07", "use", "used", "20160107x")]

LABELS = sorted([
    ("used", date(2016, 1, 1), 1, date(2016, 1, 10)), ("used", date(2016, 1, 1), 1, date(2016, 1, 10)),
    ("used", date(2016, 1, 20), 0, date(2016, 2, 12)), ("early use", date(2016, 1, 1), 1, date(2016, 1, 8)),
    ("too late", date(2016, 1, 5), 0, date(2016, 1, 28)), ("last day", date(2016, 1, 5), 1, date(2016, 1, 27)),
    ("lost use", date(2016, 1, 5), 0, date(2016, 1, 28))])


@pytest.mark.parametrize("batches", [1, 5])
def test_each_receipt_is_labelled_once_when_its_outcome_is_known(spark, scratch, batches):
    land(spark, scratch, SHOP_ROWS, SHOP_LANDINGS_SCHEMA, batches, [
        lambda rows: st.receipt_label_stream(rows, f"{scratch}/labels", f"{scratch}/progress"),
        lambda rows: st.set_aside_stream(rows, f"{scratch}/aside", f"{scratch}/aside_progress")])
    found = spark.read.parquet(f"{scratch}/labels").select("coupon_id", "received_on", "label", "known_on").collect()
    assert sorted(map(tuple, found)) == LABELS
    aside = spark.read.parquet(f"{scratch}/aside").select("coupon_id", "reason").collect()
    assert sorted(map(tuple, aside), key=repr) == [("landed late", "late"), ("lost use", "late"), ("used", "bad_date"), (None, "no_coupon")]


def test_outcomes_of_all_keys_are_found_together(spark):
    rows = [(user, 5, "c", "receipt", 10, 10 + user % 2, 2) for user in range(3000)]
    rows += [(user, 5, "c", "use", 25, 26, 1) for user in range(0, 3000, 3)] + [(None, None, None, None, None, 33, 0)]
    found = outcomes(spark.createDataFrame(rows, OPEN), 33).where("kind = 'receipt'").groupBy("label", "known").agg(F.sum("copies"))
    assert "Python" not in found._jdf.queryExecution().toString()  # no call for each key
    assert sorted(map(tuple, found.collect())) == [(0, 33, 4000), (1, 26, 2000)]


@pytest.mark.parametrize("batches", [1, 4])
def test_days_close_as_rows_land(spark, scratch, batches):
    def row(landed, coupon, day):
        return datetime.fromisoformat(f"2016-01-{landed}T23:00:00"), 1, 2, 0, coupon, "0.9", None, f"201601{day}"
    rows = [row("01", "a", "01"), row("02", "a", "01"), row("04", "", "01"), row("05", "b", "01"), row("03", "null", "03"),
            row("05", "c", "04"), row("06", "d", "06"), row("08", None, "zz"), row("03", "e", "02")]
    land(spark, scratch, rows, ONLINE_LANDINGS_SCHEMA, batches, [
        lambda stream: st.closed_days_stream(stream, f"{scratch}/days", f"{scratch}/progress")])
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/days").collect())) == [
        (date(2016, 1, 1), 3, 2), (date(2016, 1, 2), 1, 1), (date(2016, 1, 4), 1, 1)]
