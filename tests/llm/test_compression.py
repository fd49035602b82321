"""Whitening, vector codes and token files against direct computations."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from couponlens.llm import grammar
from couponlens.llm.codebooks import compress_vectors
from couponlens.llm.token_files import TokenFile, read_token_files, write_token_files
from couponlens.llm.whitening import whiten

ODD_VECTORS = [(900, None, 1), (901, [1.0, None, 0.0], 1), (902, [math.nan] * 3, 1), (903, [math.inf, 0.0, 0.0], 1)]


@pytest.fixture
def vectors(spark):
    """Made-up vectors with repeated ones, null labels, a null id and unusable rows."""
    draw = np.random.default_rng(5)
    rows = [(n, (draw.normal(size=20) * np.linspace(2, 0.2, 20)).tolist(), n % 3 or None) for n in range(400)]
    rows += [(500 + n, rows[7][1], 2) for n in range(150)] + [(None, rows[8][1], None), rows[9]]
    table = spark.createDataFrame(rows + ODD_VECTORS, "vec_id long, embedding array<double>, label int").repartition(5)
    return table, rows


def test_whitened_vectors_match_a_direct_decomposition(vectors):
    table, rows = vectors
    whole = {n: np.floor(256 * np.array(v)).astype(int) for n, v, _ in rows}
    distinct = np.unique(np.array(list(whole.values())), axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = whiten(table).collect()
    assert len(found) == 4 * len(rows)
    for k in range(1, 5):
        own = [r for r in found if r.component == k]
        axis = axes[:, -k] / math.sqrt(values[-k])
        want = np.array([(whole[r.vec_id] - sums / n) @ axis for r in own])
        got = np.array([r.whitened for r in own])
        assert np.abs(got * np.sign(got @ want) - want).max() < 1e-10
        for r in own:
            assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * whole[r.vec_id] - sums)
            assert r.explained == pytest.approx(values[-k] / values.sum(), rel=1e-10) and r.identity_error < 1e-10


def test_whitening_of_odd_tables(spark):
    kind = "vec_id long, embedding array<double>, n string"
    assert whiten(spark.createDataFrame([], kind)).count() == 0
    assert whiten(spark.createDataFrame([(n, [1.0, 2.0], "a") for n in range(5)], kind)).count() == 0
    # one direction only: a shorter vector counts as (3, 0)
    line = spark.createDataFrame([(1, [1.0, 0.0], "a"), (2, [2.0, 0.0], "a"), (3, [3.0], None)], kind)
    found = sorted((r.vec_id, abs(round(r.whitened, 9))) for r in whiten(line).collect())
    assert found == [(1, 1.224744871), (2, 0.0), (3, 1.224744871)]
    far = spark.createDataFrame([(1, [1e300, 0.0], "a"), (2, [-1e300, 0.0], "a"), (3, [0.0, 1.0], "a")], kind)
    assert {r.vec_id: r.deviation for r in whiten(far).collect()} == {1: None, 2: None, 3: 2 ** 18 + 1}


def plain_codes(rows, parts, entries, rounds):
    """Codes and codebooks by comparing every part with every entry in every round."""
    x = [[math.floor(256 * c) for c in v] for _, v, _ in rows]
    cuts = [p.tolist() for p in np.array_split(np.arange(len(x[0])), parts)]
    first = sorted(zip([n for n, *_ in rows], x), key=lambda r: (r[0] is None, r[0], r[1]))[:entries]
    books = [[[v[c] for c in cut] for _, v in first] for cut in cuts]
    for turn in range(rounds + 1):
        codes, errors = [], []
        for v in x:
            ways = [[sum((v[c] - e) ** 2 for c, e in zip(cut, entry)) for entry in book] for cut, book in zip(cuts, books)]
            codes.append([w.index(min(w)) for w in ways])
            errors.append(sum(map(min, ways)))
        for part, cut in enumerate(cuts if turn < rounds else []):
            for entry in range(len(first)):
                own = [v for v, code in zip(x, codes) if code[part] == entry]
                if own:
                    books[part][entry] = [sum(v[c] for v in own) // len(own) for c in cut]
    return ["".join(f"{c:02x}" for c in code) for code in codes], errors, books


@pytest.mark.parametrize("parts,entries,rounds", [(4, 16, 4), (6, 64, 2), (1, 1, 1)])
def test_codes_match_comparing_all_entries(vectors, parts, entries, rounds):
    table, rows = vectors
    codes, errors, books = plain_codes(rows, parts, entries, rounds)
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(n) for b in books for e in b for n in e).encode()).hexdigest()
    want = sorted([(n, code, e, by_label[label], digest) for (n, _, label), code, e in zip(rows, codes, errors)], key=repr)
    assert sorted(map(tuple, compress_vectors(table, parts, entries, rounds).collect()), key=repr) == want
    assert compress_vectors(table.where("vec_id > 899"), parts, entries, rounds).count() == 0


def test_grammar_expands_to_the_same_ids_from_any_place():
    draw = np.random.default_rng(2)
    cases = [[], [5], [7] * 1001, draw.integers(0, 5, 5000), [1, 2, 3] * 700 + [9], np.tile(draw.integers(0, 900, 300), 20)]
    for ids in (np.array(case, np.uint32) for case in cases):
        plain, rules, symbols = grammar.compress(ids)
        file = grammar.Expander(plain, rules, grammar.lengths_of(plain, rules), symbols)
        assert file.read(0, len(ids)).tolist() == ids.tolist()
        for _ in range(60):
            start, stop = sorted(draw.integers(0, len(ids) + 1, 2))
            assert file.read(start, stop).tolist() == ids[start:stop].tolist()
    assert len(symbols) + 3 * len(rules) < len(ids) / 4


@pytest.mark.parametrize("file_ids", [1, 3000, 1 << 22])
def test_token_files_hold_every_document_in_order(odd_docs, no_docs, small_docs, vocabulary, scratch, file_ids):
    library = Tokenizer.from_file(vocabulary)
    for n, docs in enumerate((odd_docs, small_docs.repartition(5))):
        files = write_token_files(docs, vocabulary, f"{scratch}/{n}", file_ids=file_ids)
        want = sorted(((r.doc_id, [*library.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in docs.collect()),
                      key=lambda r: (r[0] is not None, r[0]))
        start = 0
        found = sorted(read_token_files(files).collect(), key=lambda r: r.start)
        assert len(found) == len(want)
        for (doc_id, ids), r in zip(want, found):
            assert (r.doc_id, r.start, r.n_tokens) == (doc_id, start, len(ids))
            assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
            start += len(ids)
        one = files.orderBy("start").first()
        with open(one.path, "rb") as file:
            opened = TokenFile(file.read())
        last = one.documents - 1
        assert opened.document(last).tolist() == want[last][1]
    assert read_token_files(write_token_files(no_docs, vocabulary, f"{scratch}/none")).count() == 0


def test_long_white_space_is_packed_like_any_text(spark, vocabulary):
    from couponlens.llm.packing import token_rows
    texts = [" " * 1_000_000, "\n" * 1_000_000, "a" * 1_000_000]
    rows = token_rows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary, 1).collect()
    library = Tokenizer.from_file(vocabulary)
    for r in rows:
        ids = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert r.ids == np.array(ids, "<u4").tobytes()
