"""Every query over the tables of a small data folder: column types, and values against direct computations."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from couponlens.llm import queries

COLUMNS = {
    "web_archive_pages": "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    "nearest_vectors": "query_id bigint, rank int, vec_id bigint, score bigint",
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "document_tokens": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "document_copies": "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    "document_packing": "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
                        "offset bigint",
    "document_licenses": "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
                         "labels string, score double",
    "document_quality": "doc_id bigint, held_out boolean, score double, predicted int",
    "document_near_copies": "doc_id bigint, class_id bigint, links bigint",
    "whitened_vectors": "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
                        "identity_error double",
    "vector_codes": "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string",
    "document_token_files": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
}


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def results(spark, folder):
    """Rows by query; each query runs once."""
    held = {}

    def rows(name):
        if name not in held:
            found = getattr(queries, name)(spark, folder)
            held[name] = dict(found.dtypes), found.collect()
        return held[name]
    return rows


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    """Token ids of every text by the tokenizers library."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in texts.items()}


def crc32(numbers) -> int:
    return zlib.crc32(np.array(numbers, "<u4").tobytes())


def in_part(doc_id: int, parts: int, part: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % parts == part


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_have_their_types(results, name):
    types, rows = results(name)
    for column in COLUMNS[name].split(", "):
        column, kind = column.split(" ")
        assert types.get(column) == kind, column
    assert rows


def test_archived_pages(spark, folder, results):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {html: i for i, html in sorted(pages.items())}
    found = {r.page_id: r for r in results("web_archive_pages")[1]}
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(html).digest()).decode()
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if last[html] == i else ("revisit", last[html]))


def test_nearest_vectors(spark, folder, results):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    rows = sorted((i, v) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v))
    names, vectors = np.array([i for i, _ in rows]), np.floor(1024 * np.array([v for _, v in rows], float)).astype(int)
    want = []
    for n in np.flatnonzero(names % 100 == 0):
        scores = vectors @ vectors[n]
        best = [m for m in np.lexsort((names, -scores)) if m != n][:10]
        want += [(names[n], rank, names[m], scores[m]) for rank, m in enumerate(best, 1)]
    assert sorted(tuple(r)[:4] for r in results("nearest_vectors")[1]) == sorted(want)


def test_shards_are_as_even_as_dealing_one_group_at_a_time(texts, results):
    rows = results("document_shards")[1]
    loads, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[text].add(r.shard)
    assert len(rows) == len(texts) and loads.keys() == set(range(8)) and all(len(p) == 1 for p in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups, direct = Counter(), [0] * 8
    for text in texts.values():
        groups[text] += len(text.encode()) + 1
    for size in sorted(groups.values(), reverse=True):
        direct[direct.index(min(direct))] += size
    assert max(loads.values()) <= max(direct) * 1.02


def test_languages_and_quality_of_held_out_documents(spark, folder, texts, results):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = results("document_languages")[1]
    assert len(rows) == len(texts) and all(r.held_out == in_part(r.doc_id, 4, 2) and 0 <= r.score <= 1 for r in rows)
    judged = [r.lang_pred == lang[r.doc_id] for r in rows if r.held_out and lang[r.doc_id] and r.lang_pred != "und"]
    assert np.mean(judged) > 0.9
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = results("document_quality")[1]
    assert len(rows) == len(texts) and all(r.held_out == in_part(r.doc_id, 3, 1) and r.predicted == (r.score >= 0.5) for r in rows)
    scores = {kind: np.array([r.score for r in rows if r.held_out and quality.get(r.doc_id) == kind]) for kind in (0, 1)}
    above = scores[1][:, None] - scores[0][None, :]
    assert (above > 0).mean() + (above == 0).mean() / 2 > 0.9


def test_tokens_packing_and_token_files(texts, ids, results):
    tokenizer, ids = ids
    for r in results("document_tokens")[1]:
        own = ids[r.doc_id]
        assert (r.n_tokens, r.ids_sha256) == (len(own), hashlib.sha256(np.array(own, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(own, skip_special_tokens=False).encode()).hexdigest()
    start = 0
    for r in sorted(results("document_token_files")[1]):
        own = [*ids[r.doc_id], 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(own), crc32(own))
        start += len(own)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in results("document_packing")[1]:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, own in pieces.items():
        whole, end = [*ids[i], 1], 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (end, len(whole), crc32(whole[end:end + r.length]))
            end += r.length
        assert end == len(whole)
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048


def test_copies_of_documents(texts, results):
    last, count = {text: i for i, text in sorted(texts.items())}, Counter(texts.values())
    rows = results("document_copies")[1]
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (last[text], count[text], last[text] == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_vector_codes_and_whitening(spark, folder, results):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    rows = sorted((i, v) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v))
    names, x = [i for i, _ in rows], np.floor(256 * np.array([v for _, v in rows], float)).astype(int)
    parts = np.stack(np.split(x, 16, axis=1), 1)  # vector, part, component
    books = parts[:64].copy()
    for turn in range(3):
        far = ((parts[:, None] - books[None]) ** 2).sum(3)
        codes = far.argmin(1)
        for part in range(16) if turn < 2 else ():
            for entry in set(codes[:, part]):
                books[entry, part] = np.floor_divide(parts[codes[:, part] == entry, part].sum(0), (codes[:, part] == entry).sum())
    found = {r.vec_id: r for r in results("vector_codes")[1]}
    assert found.keys() == set(names)
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()
    for n, i in enumerate(names):
        assert (found[i].code, found[i].error) == (bytes(codes[n].tolist()).hex(), far[n].min(0).sum())
        assert found[i].codebooks_sha256 == digest
    fitted = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    for r in results("whitened_vectors")[1]:
        own, k = x[names.index(r.vec_id)], -r.component
        assert r.n == len(fitted) and r.deviation == ((len(fitted) * own - fitted.sum(0)) ** 2).sum()
        assert abs(r.whitened) == pytest.approx(abs((own - fitted.mean(0)) @ axes[:, k]) / values[k] ** 0.5, abs=1e-7)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-4) and r.identity_error <= 1e-4
