"""Every stage of the corpus pipeline over odd, empty and ordinary documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

FILTERS = [stage for name, stage in corpus_pipeline.STAGES if name != "packing"]


@pytest.fixture
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("stage", FILTERS, ids=lambda stage: stage.__name__)
def test_stages_only_leave_out_rows(spark, folder, odd_docs, no_docs, stage):
    rows = {repr(tuple(r)) for r in odd_docs.collect()}
    left = stage(spark, odd_docs, folder)
    assert left.columns == odd_docs.columns
    assert {repr(tuple(r)) for r in left.collect()} <= rows
    assert stage(spark, no_docs, folder).count() == 0


def test_nothing_to_learn_from_leaves_all_documents(spark, scratch, small_docs):
    # labels of other documents only, or of one kind only
    for n, rows in enumerate(([(-1, 0, 0), (-2, 1, 0)], [(r.doc_id, 0, 0) for r in small_docs.limit(50).collect()])):
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/{n}/labels.parquet")
        assert corpus_pipeline.keep_good_quality(spark, small_docs, f"{scratch}/{n}").count() == small_docs.count()
    no_language = small_docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, no_language, scratch).count() == small_docs.count()


def test_column_names_with_dots_change_nothing(spark, folder, small_docs):
    dotted = small_docs.withColumn("a.b", F.lit("own"))
    for stage in FILTERS:
        left = stage(spark, dotted, folder)
        assert left.columns == dotted.columns and left.count() == stage(spark, small_docs, folder).count() > 100


def test_packed_documents_are_distinct_and_whole(spark, folder, small_docs):
    pieces = corpus_pipeline.run(spark, folder).collect()
    texts = {r.doc_id: r.text for r in small_docs.collect()}
    packed = {p.doc_id for p in pieces}
    assert packed and packed <= texts.keys() and len({texts[n] for n in packed}) == len(packed)
    lengths = {n: sum(p.length for p in pieces if p.doc_id == n) for n in packed}
    assert all(lengths[p.doc_id] == p.doc_tokens for p in pieces)
