"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Greedy merging leaves exactly one last token for every prefix of a piece of
text.  It is found without merging anything: a suffix automaton of the
vocabulary gives all tokens that end at a byte, and among them the last token
is the one that can stand next to the last token of the prefix before it, in
the sense that no merge would ever join across their border.  Following the
stored tokens back from the end gives the ids.

Ids are those of the ``tokenizers`` library for a byte-level vocabulary file
with ``add_special_tokens=False``: strings of special tokens that occur in a
text become their ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_50k.json"

#: How byte-level vocabularies cut text into pieces before merging.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same cuts for text of only the characters that ``COMMON_TEXT`` allows.
COMMON_PIECES = (r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+"
                 r"| ?[^\sA-Za-z0-9À-ÖØ-öø-ÿ]+|\s+(?!\S)|\s+")
COMMON_TEXT = r"[\t\n\r -~À-ÖØ-öø-ÿ]*"

LONGEST_KEPT_PIECE = 64
MOST_KEPT_PIECES = 1_000_000


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_characters() -> dict[str, int]:
    """The printable stand-in characters of byte-level vocabularies, to bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Vocabulary:
    """Tokens of a byte-level vocabulary file, ordered by when merges make them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte = byte_characters()
        ids = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        singles = sorted(to_byte, key=to_byte.get)
        rank = {text: n for n, text in enumerate(singles)}
        self.parts: list[tuple[int, int] | None] = [None] * len(singles)
        self.joined: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = (rank[left], rank[right])
            self.joined[pair] = rank[left + right] = len(self.parts)
            self.parts.append(pair)
        names = sorted(rank, key=rank.get)
        if len(names) != len(self.parts):
            raise ValueError(f"{path}: two merges make the same token")
        self.tokens = [bytes(map(to_byte.__getitem__, name)) for name in names]
        self.ids = [ids[name] for name in names]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        by_id = dict(zip(self.ids, self.tokens)) | {n: text.encode() for text, n in self.special.items()}
        self.bytes_of = [by_id.get(n, b"") for n in range(max(by_id) + 1)]


class TokenAutomaton:
    """Suffix automaton of all tokens: which of them end at each byte of a text."""

    def __init__(self, tokens: list[bytes]):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        own = {self._add(token): (len(token), n) for n, token in enumerate(tokens)}
        self.ending: list[tuple] = [()] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            above = self.ending[self.link[state]]
            self.ending[state] = (own[state], *above) if state in own else above

    def _state(self, length: int, link: int, step: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.length) - 1

    def _split(self, state: int, byte: int, target: int) -> int:
        """A state of its own for the strings of ``target`` that ``state`` leads to."""
        part = self._state(self.length[state] + 1, self.link[target], dict(self.step[target]))
        self.link[target] = part
        while state >= 0 and self.step[state].get(byte) == target:
            self.step[state][byte] = part
            state = self.link[state]
        return part

    def _add(self, token: bytes) -> int:
        """Adds one token and returns the state that stands for it whole."""
        last = 0
        for byte in token:
            target = self.step[last].get(byte)
            if target is not None:
                fits = self.length[target] == self.length[last] + 1
                last = target if fits else self._split(last, byte, target)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and byte not in self.step[state]:
                self.step[state][byte] = new
                state = self.link[state]
            if state >= 0:
                target = self.step[state][byte]
                fits = self.length[target] == self.length[state] + 1
                self.link[new] = target if fits else self._split(state, byte, target)
            last = new
        return last


class KeptPieces(dict):
    """Ids of pieces by their text; a piece that is missing is encoded first."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoder.encode_piece(piece.encode())
        if len(piece) <= LONGEST_KEPT_PIECE:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts to ids and decodes them; keeps the ids of frequent pieces."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.automaton = TokenAutomaton(self.vocabulary.tokens)
        self.beside: dict[int, bool] = {}  # by left * tokens + right
        self.kept = KeptPieces(self)
        self.id_bytes = [n.to_bytes(4, "little") for n in self.vocabulary.ids]
        self.pieces, self.common_pieces = regex.compile(PIECES), re.compile(COMMON_PIECES)
        self.common_text = re.compile(COMMON_TEXT)
        special = sorted(self.vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def can_stand_beside(self, left: int, right: int) -> bool:
        """Whether merging leaves a border between two adjacent tokens.

        The merges that made both are undone from the last to the first.  At
        each point the two tokens at the border must not have a merge of
        their own that would have come before the one just undone.
        """
        joined, parts, next_merge = self.vocabulary.joined, self.vocabulary.parts, len(self.id_bytes)
        while True:
            if joined.get((left, right), next_merge) < next_merge:
                return False
            if parts[max(left, right)] is None:
                return True
            if left > right:
                next_merge, left = left, parts[left][1]
            else:  # of equal merges the left one comes first, so this one also yields to its own rank
                next_merge, right = right + 1, parts[right][0]

    def encode_piece(self, piece: bytes) -> bytes:
        """Ids of one piece, as little-endian 32-bit integers."""
        step, link, length, ending = (self.automaton.step, self.automaton.link,
                                      self.automaton.length, self.automaton.ending)
        beside, last, n = self.beside, [-1], len(self.id_bytes)
        state = matched = end = 0
        for byte in piece:
            end += 1
            target = step[state].get(byte)
            while target is None:
                state = link[state]
                matched = length[state]
                target = step[state].get(byte)
            state = target
            matched += 1
            for size, token in ending[state if matched == length[state] else link[state]]:
                if size == end:
                    break
                pair = last[end - size] * n + token
                fits = beside.get(pair)
                if fits is None:
                    fits = beside[pair] = self.can_stand_beside(*divmod(pair, n))
                if fits:
                    break
            last.append(token)
        found, tokens = [], self.vocabulary.tokens
        while end:
            found.append(self.id_bytes[last[end]])
            end -= len(tokens[last[end]])
        return b"".join(reversed(found))

    def _encode_plain(self, text: str) -> bytes:
        pieces = self.common_pieces if self.common_text.fullmatch(text) else self.pieces
        return b"".join(map(self.kept.__getitem__, pieces.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if len(self.kept) > MOST_KEPT_PIECES:
            self.kept.clear()
        if len(self.beside) > MOST_KEPT_PIECES:
            self.beside.clear()
        found: list[bytes] = []
        for part in self.special.split(text) if self.special else [text]:
            known = self.vocabulary.special.get(part)
            if known is None:
                found.append(self._encode_plain(part))
            else:
                found.append(known.to_bytes(4, "little"))
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, built once in each Python worker."""
    return Encoder(path)



def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text", digests: bool = False) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the text
    decoded from them.  With ``digests`` the columns are ``ids_sha256`` and
    ``decoded_sha256`` instead (lowercase hex), so that long texts do not pass
    between processes twice.  A null text counts as empty and has no ids; null
    ids and repeated rows are carried along; other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            counts, ids, texts = [], [], []
            for text in batch.column(1):
                found = bpe.encode(text.as_py() or "")
                decoded = bpe.decode(found)
                counts.append(len(found))
                ids.append(hashlib.sha256(found).hexdigest() if digests else found.tobytes())
                texts.append(hashlib.sha256(decoded.encode()).hexdigest() if digests else decoded)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()),
                 pa.array(ids, pa.string() if digests else pa.binary()), pa.array(texts, pa.string())],
                names=[id_col, *names])

    names = ["n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["n_tokens", "ids", "decoded"]
    id_type = docs.schema[id_col].dataType.simpleString()
    kinds = ["bigint", "string" if digests else "binary", "string"]
    schema = ", ".join(f"`{n}` {k}" for n, k in zip([id_col, *names], [id_type, *kinds]))
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
