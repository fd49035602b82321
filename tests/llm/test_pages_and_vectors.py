"""Web archives and exact vector search."""

from __future__ import annotations

import base64
import hashlib
import math

import numpy as np
import pytest

from couponlens.llm.vector_search import top_k
from couponlens.llm.web_archive import archive_files, archived_pages, read_archives, write_archives


@pytest.fixture
def pages(spark):
    bodies = [None, "", "<p>é</p>", "<p>é</p>", "big " * 40_000, "WARC/1.0\r\n\r\n", "<p>é</p>"]
    rows = [(n, None if n == 2 else f"http://made.up/{n}?a b\r\n", b, "x") for n, b in enumerate(bodies)]
    return spark.createDataFrame(rows + [(None, None, "no id", "x"), rows[-1]], "page_id long, url string, html string, fields string")


def test_pages_come_back_from_archives(pages):
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    found = archived_pages(pages).collect()
    assert len(found) == 9
    for r in found:
        last = max((i for i in html if i is not None and html[i] == html[r.page_id]), default=None)
        assert r.payload_bytes == len(html[r.page_id])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html[r.page_id]).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if last == r.page_id else ("revisit", last))
    assert archived_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("split_bytes", [50, 700, 10 ** 8])
def test_every_split_size_reads_each_record_once(pages, scratch, split_bytes):
    folder = f"file://{scratch}/archive"
    write_archives(pages, folder)
    records = read_archives(archive_files(pages.sparkSession, folder), split_bytes).collect()
    assert len(records) == 9 and len({(r.path, r.place) for r in records}) == 9
    kept = {r.payload.decode() for r in records if r.payload is not None}
    assert kept == {r.html or "" for r in pages.collect()}


def test_best_matches_are_exact(spark):
    draw = np.random.default_rng(1)
    vectors = {n: draw.normal(size=12).round(2).tolist() for n in range(300)}
    vectors |= {n: vectors[0] for n in range(300, 330)}  # many ties
    odd = [(400, None), (401, []), (402, [1.0, None]), (403, [float("nan")] * 12), (404, [math.inf] * 12),
           (405, [1.0, 2.0]), (406, [3.0, -1.0]), (None, [1.0] * 12), (5, vectors[5])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").repartition(4)
    whole = {n: [math.floor(1024 * x) for x in v] for n, v in vectors.items()}
    found = top_k(table, table.where("vec_id % 10 = 0 or vec_id = 405"), k=10).collect()
    for query in range(0, 330, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), n) for n, v in whole.items() if n != query)[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(rank, n, -score) for rank, (score, n) in enumerate(scores, 1)]
    assert [(r.vec_id, r.rank) for r in found if r.query_id == 405] == [(406, 1)]
    assert {r.query_id for r in found} == {*range(0, 330, 10), 405}
    assert sorted(top_k(table, table.where("vec_id % 10 = 0 or vec_id = 405"), least_parts=1, part_blocks=1).collect()) == sorted(found)
    assert top_k(table.limit(0), table).count() == 0


def test_repeated_ids_leave_room_for_other_matches(spark):
    rows = [(1, [9.0, 9.0])] * 12 + [(1, [8.0, 8.0])] + [(n, [float(n), 1.0]) for n in range(2, 14)] + [(100, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = top_k(table, table.where("vec_id = 100"), k=10).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, *range(13, 4, -1)] and found[0].score == 18 * 1024 ** 2
