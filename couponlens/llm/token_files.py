"""Token ids of a corpus in compact binary files that can be read from any place.

Documents are written in the order of their ids, each followed by an end token.
A file holds a stretch of them as a grammar of frequent pairs (see
:mod:`couponlens.llm.grammar`), so a reader can take any document, or any
window of ids, without expanding the rest.

Layout, all integers little-endian: the bytes ``IDPAIRS1``; seven 64-bit
counts (documents, ids, plain symbols, rules, symbols, bytes for each symbol, flag for
null ids); the documents' ids (64-bit) and where each ends (64-bit); for each rule its two
symbols and its length (32-bit each); the symbols.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlens.llm.common import written
from couponlens.llm.grammar import Expander, compress, lengths_of
from couponlens.llm.packing import encode
from couponlens.llm.web_archive import store
from couponlens.session import scratch_dir

MAGIC = b"IDPAIRS1"
#: A file ends with the document that reaches so many ids.
FILE_IDS = 4 << 20
FILES = "path string, part long, number long, documents long, ids long"


def file_bytes(doc_ids: list[int | None], ends: np.ndarray, ids: np.ndarray) -> bytes:
    """One file with the given documents; ``ends`` says where each ends in ``ids``."""
    plain, rules, symbols = compress(ids)
    width = 2 if plain + len(rules) <= 1 << 16 else 3 if plain + len(rules) <= 1 << 24 else 4
    missing = np.array([n is None for n in doc_ids], np.uint8)
    counts = [len(doc_ids), len(ids), plain, len(rules), len(symbols), width, int(missing.any())]
    table = np.column_stack([rules, lengths_of(plain, rules)]).astype("<u4")
    packed = symbols.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width]
    return b"".join([MAGIC, np.array(counts, "<i8").tobytes(), np.array([n or 0 for n in doc_ids], "<i8").tobytes(),
                     missing.tobytes() if counts[-1] else b"", ends.astype("<i8").tobytes(), table.tobytes(), packed.tobytes()])


class TokenFile:
    """A file's documents: ``doc_ids``, where each ends in the file's ids, and the ids."""

    def __init__(self, data: bytes):
        if data[:len(MAGIC)] != MAGIC:
            raise ValueError("not a file of token ids")
        self.data, self.at = data, len(MAGIC)
        documents, self.n_ids, plain, rules, symbols, width, nulls = self._take("<i8", 7).tolist()
        self.doc_ids: list[int | None] = self._take("<i8", documents).tolist()
        if nulls:
            gone = self._take("u1", documents)
            self.doc_ids = [None if g else n for n, g in zip(self.doc_ids, gone)]
        self.ends = self._take("<i8", documents)
        table = self._take("<u4", 3 * rules).reshape(-1, 3).astype(np.int64)
        wide = np.zeros((symbols, 4), np.uint8)
        wide[:, :width] = self._take("u1", symbols * width).reshape(-1, width)
        self.ids = Expander(plain, table[:, :2], table[:, 2], wide.view("<u4").ravel())

    def _take(self, kind: str, count: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, count, self.at)
        self.at += found.nbytes
        return found

    def document(self, number: int) -> np.ndarray:
        """The ids of the file's n-th document."""
        return self.ids.read(int(self.ends[number - 1]) if number else 0, int(self.ends[number]))


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text", file_ids: int = FILE_IDS) -> DataFrame:
    """Encodes documents and writes them into ``folder`` in the order of their ids; returns the files.

    Columns: ``path``, ``documents``, ``ids`` and ``start``, the ids in all
    files before it.  A null text has no ids but the end token.  Null document
    ids come first, repeated rows are written like others, and an empty table
    gives no file.  All executors must reach ``folder``.  Files that a lost task leaves are not among
    those returned, so read only these.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # the number of partitions is given, since documents of equal number can differ much in size
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = store(folder)
        files.create_dir(root, recursive=True)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, found, total = [], [], 0

        def finished() -> pa.RecordBatch:
            name = f"ids-{part:06d}-{number:06d}-{uuid.uuid4().hex}.bin"
            with files.open_output_stream(posixpath.join(root, name), compression=None) as out:
                out.write(file_bytes(doc_ids, np.cumsum([len(f) for f in found]), np.concatenate(found)))
            return pa.RecordBatch.from_pydict({"path": [posixpath.join(folder, name)], "part": [part], "number": [number],
                                               "documents": [len(doc_ids)], "ids": [total]})

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                doc_ids.append(doc_id.as_py())
                found.append(np.append(encode(vocabulary, text.as_py() or ""), end_id).astype(np.uint32))
                total += len(found[-1])
                if total >= file_ids:
                    yield finished()
                    doc_ids, found, total, number = [], [], 0, number + 1
        if doc_ids:
            yield finished()

    files = written(ordered.mapInArrow(run, FILES), "token-files")
    # one row for each file, however many documents it has
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "documents", "ids", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """All documents of the files ``path`` with ``start``.

    Columns: the id, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers), the end token included.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                source, name = store(path)
                with source.open_input_file(name) as opened:
                    file = TokenFile(opened.read())
                ends = np.append(0, file.ends)
                for first in range(0, len(file.doc_ids), 1024):
                    last = min(first + 1024, len(file.doc_ids))
                    ids = file.ids.read(int(ends[first]), int(ends[last])).astype("<u4")
                    cuts = ends[first:last + 1] - ends[first]
                    parts = [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[first:last], pa.int64()), pa.array(start + ends[first:last]),
                         pa.array(np.diff(cuts)), pa.array(parts, pa.binary())], names=[id_col, "start", "n_tokens", "ids"])

    listed = files.select("path", "start")
    return listed.repartition(max(1, listed.count())).mapInArrow(
        run, f"`{id_col}` long, start long, n_tokens long, ids binary")


def stored_tokens(docs: DataFrame, vocabulary: str, end_id: int = 2) -> DataFrame:
    """Writes the documents' ids to files in the scratch folder and reads them back."""
    return read_token_files(write_token_files(docs, vocabulary, scratch_dir(docs.sparkSession, "tokens"), end_id))
