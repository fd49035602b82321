"""The standalone jobs write the files their consumers expect."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from couponlens import jobs
from couponlens.operators.consumption import with_positive_ratio
from couponlens.plans import lines, model, offline
from couponlens.sources.export_lines import read_export_folder
from couponlens.sources.tables import read_offline_log, read_online_lines, read_scoring_log, table_path
from datafolders import data_dir

ROOT_NAME = "sf0.001"


def _export_folder(spark, root: str, folder: str) -> str:
    """The raw online export files of the table, one text file per export file."""
    (read_online_lines(spark, root).repartition("file_name")
     .sortWithinPartitions("file_name", "line_no")
     .select("file_name", F.col("line").alias("value"))
     .write.partitionBy("file_name").text(folder))
    return folder


def _csv_folder(df, folder: str) -> str:
    df.write.option("header", True).option("nullValue", "null").csv(folder)
    return folder


def _lines(folder: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path) as f:
            out.extend(f.read().splitlines())
    return out


def test_coupon_usage_job(spark, scratch):
    root = data_dir(ROOT_NAME)
    source = _export_folder(spark, root, f"{scratch}/export")
    jobs.coupon_usage_job(spark, source, f"{scratch}/usage")
    written = [line.split("\t") for line in _lines(f"{scratch}/usage")]
    uses = [int(u) for _, u in written]
    assert uses == sorted(uses, reverse=True)
    want = {(r.coupon_id, r.uses) for r in lines.online_lines_coupon_usage(spark, root).collect()}
    assert {(c, int(u)) for c, u in written} == want
    with pytest.raises(Exception):
        jobs.coupon_usage_job(spark, source, f"{scratch}/usage")


def test_merchant_table_round_trip(spark, scratch):
    root = data_dir(ROOT_NAME)
    source = _export_folder(spark, root, f"{scratch}/export")
    jobs.merchant_consumption_job(spark, source, f"{scratch}/table")
    written = [line.split("\t") for line in _lines(f"{scratch}/table")]
    ids = [w[0] for w in written]
    assert ids == sorted(ids)
    jobs.merchant_positive_ratio_job(spark, f"{scratch}/table", f"{scratch}/ratio")
    files = glob.glob(f"{scratch}/ratio/part-*")
    assert len(files) == 1
    report = [line.split(" ") for line in _lines(f"{scratch}/ratio")]
    ratios = [float(r[5]) for r in report]
    assert ratios == sorted(ratios, reverse=True)
    table = lines.online_lines_merchant_consumption(spark, root)
    want = {(r.merchant_id, r.total, r.positive_ratio)
            for r in with_positive_ratio(table).collect()}
    assert {(r[0], int(r[4]), float(r[5])) for r in report} == want


def test_coupon_period_distribution_job(spark, scratch):
    root = data_dir(ROOT_NAME)
    source = _csv_folder(read_offline_log(spark, root), f"{scratch}/offline")
    jobs.coupon_period_distribution_job(spark, source, f"{scratch}/periods")
    report = [line.split(" ") for line in _lines(f"{scratch}/periods")]
    assert [r[0] for r in report] == sorted(r[0] for r in report)
    want = {tuple(r) for r in offline.coupon_period_distribution(spark, root).collect()}
    assert {(r[0], float(r[1]), float(r[2]), float(r[3])) for r in report} == want


def test_predict_redemption_job(spark, scratch):
    root = data_dir(ROOT_NAME)
    off = _csv_folder(read_offline_log(spark, root), f"{scratch}/offline")
    sc = _csv_folder(read_scoring_log(spark, root), f"{scratch}/scoring")
    result = jobs.predict_redemption_job(spark, off, sc, f"{scratch}/out")
    assert 0.0 <= result["auc"] <= 1.0
    files = glob.glob(f"{scratch}/out/predictions/part-*")
    assert len(files) == 1
    with open(files[0]) as f:
        header = f.readline().strip()
    assert header == "User_id,Merchant_id,Coupon_id,Date_received,use_prob,prediction"
    written = spark.read.option("header", True).csv(f"{scratch}/out/predictions")
    scored = model.scoring_features(spark, root).count()
    unscorable = spark.read.parquet(f"{scratch}/out/unscorable").count()
    assert written.count() == scored
    assert scored + unscorable == read_scoring_log(spark, root).count()
    assert written.where(~F.col("Date_received").rlike("^[0-9]{8}$")).count() == 0


@pytest.fixture
def small_splits(spark):
    """Text files read in many small splits, so one file spans several tasks."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2k")
    yield
    spark.conf.set(key, before)


def test_export_folder_numbers_lines_across_splits(spark, scratch, small_splits):
    root = data_dir("odd")
    source = _export_folder(spark, root, f"{scratch}/export")
    got = read_export_folder(spark, source)
    want = read_online_lines(spark, root).select("file_name", "line_no", "line")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_export_job(spark, scratch, small_splits):
    root = data_dir("odd")
    source = _export_folder(spark, root, f"{scratch}/export")
    jobs.ingest_export_job(spark, source, f"{scratch}/out")
    rows = spark.read.parquet(f"{scratch}/out/rows")
    rejects = spark.read.parquet(f"{scratch}/out/rejects")
    assert (sorted(map(tuple, rows.collect()))
            == sorted(map(tuple, lines.online_lines_parse(spark, root).collect())))
    assert (sorted(map(tuple, rejects.collect()))
            == sorted(map(tuple, lines.online_lines_rejects(spark, root).collect())))


def test_data_quality_job_quarantines_bad_rows(spark, scratch):
    root = data_dir("odd")
    logs = {name: table_path(root, name) for name in ("online_log", "offline_log", "scoring_log")}
    report = jobs.data_quality_job(spark, logs["online_log"], logs["offline_log"],
                                   logs["scoring_log"], scratch)
    bad = {(r.table_name, r.column_name): r.bad for r in report.collect()}
    assert sum(bad.values()) > 0
    for name in logs:
        kept = spark.read.parquet(f"{scratch}/quarantine/{name}")
        flagged = kept.select(F.explode("bad_columns").alias("c")).groupBy("c").count().collect()
        per_column = {r.c: r["count"] for r in flagged}
        for (table, column), n in bad.items():
            if table == name:
                assert per_column.get(column, 0) == n, (table, column)
        source = spark.read.parquet(logs[name])
        assert kept.drop("bad_columns").exceptAll(source).count() == 0
