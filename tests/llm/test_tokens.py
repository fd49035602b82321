"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from couponlens.llm.bpe import encode_texts, encoder
from couponlens.llm.packing import pack_documents


def test_random_texts_encode_like_the_library(vocabulary):
    library, own, draw = Tokenizer.from_file(vocabulary), encoder(vocabulary), random.Random(3)
    letters = "ab e\nthinéß1_'’ \t" + "".join(map(chr, range(1, 40))) + "²Ⅷ٣一 ​﻿"
    texts = ["".join(draw.choices(letters, k=draw.randrange(80))) for _ in range(1500)]
    for text in [*texts, "aaaa" * 800, " " * 500, "<|endoftext|><|endoftext|>x"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_every_token_encodes_to_itself(vocabulary):
    own = encoder(vocabulary)
    assert all(own.encode_piece(token) == own.id_bytes[n] for n, token in enumerate(own.vocabulary.tokens))


def test_odd_documents_round_trip(odd_docs, no_docs, vocabulary):
    rows = encode_texts(odd_docs, vocabulary).join(odd_docs, "doc_id").collect()
    assert rows and all(r.decoded == (r.text or "") for r in rows)
    assert encode_texts(odd_docs, vocabulary).count() == odd_docs.count()
    assert encode_texts(no_docs, vocabulary).count() == 0


def test_pieces_hold_every_id_once_and_fill_sequences(odd_docs, small_docs, no_docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    for docs in (odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), small_docs.repartition(5)):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        pieces, sequences = defaultdict(list), defaultdict(list)
        for p in pack_documents(docs, vocabulary, length=256).collect():
            pieces[p.doc_id].append(p)
            sequences[p.sequence_id].append((p.offset, p.length))
            assert len(p.ids) == 4 * p.length
        for doc_id, text in texts.items():
            ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
            own = sorted(pieces[doc_id], key=lambda p: p.start)
            assert zlib.crc32(b"".join(p.ids for p in own)) == zlib.crc32(ids.tobytes())
            assert {p.doc_tokens for p in own} == {len(ids)}
        for number, spans in sequences.items():
            end = 0
            for offset, length in sorted(spans):
                assert offset == end
                end += length
            assert end == 256 or number == max(sequences)
        assert sorted(sequences) == list(range(len(sequences)))
    assert pack_documents(no_docs, vocabulary).count() == 0
