"""Exact duplicates, found by inserting whole texts into compressed radix tries.

Every text is inserted, byte for byte, into a Patricia trie; the node where it
ends holds the largest id seen there and how often the text came.  Each input
partition first does this alone, so that a text with millions of copies leaves
it as one row; rows are then dealt out by length and content hash and inserted
again.  A trie that outgrows its memory writes whole subtrees to disk and
works through them one after the other.
"""

from __future__ import annotations

import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlens.llm.common import in_slices

TRIE_BYTES = 96 << 20
NODE_BYTES = 300


class Node:
    """A trie node: the bytes that lead to it, its children by first byte, its owner."""

    __slots__ = ("label", "children", "owner", "spill")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.owner: list | None = None  # [id, copies, rows with that id, digest]
        self.spill = None


def merge_owner(a: list | None, b: list) -> list:
    """Owner of two sets of copies: the larger id, a null one being smallest."""
    if a is None:
        return list(b)
    ids = a[0], b[0]
    best = max((i for i in ids if i is not None), default=None)
    return [best, a[1] + b[1], sum(x[2] for x in (a, b) if x[0] == best), a[3]]


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, found by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class OwnerTrie:
    """Patricia trie of whole texts that spills subtrees beyond ``max_bytes``."""

    def __init__(self, max_bytes: int = TRIE_BYTES):
        self.root, self.max_bytes, self.held = Node(b""), max_bytes, 0

    def insert(self, text: bytes, owner: list) -> None:
        """Adds copies of a text: ``owner`` is [id, copies, rows with that id, digest]."""
        node, at = self.root, 0
        while at < len(text):
            if node.spill:
                pickle.dump((text[at:], owner), node.spill)
                return
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.held += len(child.label) + NODE_BYTES
                node, at = child, len(text)
                break
            shared = common_prefix(child.label, text[at:at + len(child.label)])
            if shared < len(child.label):
                upper = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
                self.held += NODE_BYTES
            node, at = child, at + shared
        if node.spill:
            pickle.dump((b"", owner), node.spill)
            return
        node.owner = merge_owner(node.owner, owner)
        if self.held > self.max_bytes:
            self._spill()

    def _spill(self) -> None:
        """Writes the largest subtree below the first fork to disk and empties it."""
        fork = self.root
        while len(live := [c for c in fork.children.values() if not c.spill and c.children]) == 1:
            fork = live[0]
        if not live:  # a few long texts, with nothing below them to write out
            return
        size, node = max(((sum(len(n.label) + NODE_BYTES for _, n in walk(c, b"")), c) for c in live),
                         key=lambda sized: sized[0])
        spill = tempfile.TemporaryFile(prefix="texts-")
        for rest, below in walk(node, b""):
            rest = rest[len(node.label):]
            if below.owner:
                pickle.dump((rest, below.owner), spill)
            for more, owner in spilled_texts(below.spill):
                pickle.dump((rest + more, owner), spill)
        node.children, node.owner, node.spill = {}, None, spill
        self.held -= size - len(node.label) - NODE_BYTES

    def owners(self) -> Iterator[tuple[bytes, list]]:
        """Every text with its owner; spilled subtrees follow one by one."""
        spilled = []
        for text, node in walk(self.root, b""):
            if node.spill:
                spilled.append((text, node.spill))
            elif node.owner:
                yield text, node.owner
        self.root, self.held = Node(b""), 0
        for prefix, file in spilled:
            part = OwnerTrie(self.max_bytes)
            for entry in spilled_texts(file):
                part.insert(*entry)
            for rest, owner in part.owners():
                yield prefix + rest, owner


def spilled_texts(file) -> Iterator[tuple[bytes, list]]:
    """What a subtree's file holds, if it has one; the file goes afterwards."""
    if file:
        end = file.seek(0, os.SEEK_END)
        file.seek(0)
        while file.tell() < end:
            yield pickle.load(file)
        file.close()


def walk(node: Node, before: bytes) -> Iterator[tuple[bytes, Node]]:
    """All nodes below and including ``node`` with the text that leads to each."""
    open_nodes = [(before + node.label, node)]
    while open_nodes:
        text, node = open_nodes.pop()
        yield text, node
        open_nodes += [(text + c.label, c) for c in node.children.values()]


OWNERS = pa.schema([("size", pa.int64()), ("digest", pa.binary()), ("text", pa.binary()), ("owner", pa.int64()),
                    ("copies", pa.int64()), ("owner_rows", pa.int64())])
OWNERS_DDL = "size long, digest binary, text binary, owner long, copies long, owner_rows long"


def _own(with_text: bool, max_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = OwnerTrie(max_bytes)
        for batch in batches:
            digests, texts, owners, copies, rows = (batch.column(c) for c in OWNERS.names[1:])
            for n in range(batch.num_rows):
                trie.insert(texts[n].as_py(), [owners[n].as_py(), copies[n].as_py(), rows[n].as_py(),
                                               digests[n].as_py()])
        found = ((len(t), o[3], t if with_text else b"", *o[:3]) for t, o in trie.owners())
        yield from in_slices(found, OWNERS, size=lambda row: len(row[2]) + 100)
    return run


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per different text: ``size``, ``digest``, ``owner``, ``copies``, ``owner_rows``.

    ``owner`` is the largest id among the copies (null if all are null) and
    ``owner_rows`` the number of rows that carry it.  Null counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    single = docs.select(F.octet_length(text).cast("long").alias("size"), F.unhex(F.sha2(text, 256)).alias("digest"),
                         text.alias("text"), F.col(id_col).cast("long").alias("owner"),
                         F.lit(1).cast("long").alias("copies"), F.lit(1).cast("long").alias("owner_rows"))
    local = single.mapInArrow(_own(True, max_bytes), OWNERS_DDL)
    return local.repartition("size", "digest").mapInArrow(_own(False, max_bytes), OWNERS_DDL).drop("text")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``kept`` marks the row with the largest id of each text.  Rows that repeat
    both text and id are all marked; a group whose ids are all null keeps its
    rows.  :func:`drop_copies` leaves exactly one row of each text.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("size"),
                       F.unhex(F.sha2(text, 256)).alias("digest"))
    return (rows.join(text_owners(docs, id_col, text_col), ["size", "digest"])
            .select(id_col, F.col("owner").alias("keep_id"), F.col("copies").alias("group_size"),
                    F.col(id_col).eqNullSafe(F.col("owner")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text: that with the largest id; columns unchanged."""
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
    owners = text_owners(docs, id_col, text_col).select("owner", F.col("digest").alias("owned"))
    # the row as one value, so that no name of its columns can clash
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), digest.alias("digest"))
    kept = rows.join(owners, F.col("id").eqNullSafe(F.col("owner")) & (F.col("digest") == F.col("owned")), "left_semi")
    once = Window.partitionBy("id", "digest").orderBy("digest")
    return kept.withColumn("n", F.row_number().over(once)).where("n = 1").select("row.*")
