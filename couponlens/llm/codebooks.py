"""Compression of vectors to one small code for each part of their components.

Every part has a codebook of typical values, improved over a few rounds: each
vector's part goes to the nearest entry, and each entry moves to the mean of its
parts.  All of it is whole-number arithmetic, so the codes do not depend on how
the vectors are spread over a cluster.

Most parts keep their entry from one round to the next.  To see that without comparing
all entries, each part keeps a lower bound on its distance to every other entry, with the
round in which it was measured.  Since all former codebooks are kept, the bound shrinks only by
how far entries lie from where they were in that round, not by the sum of their moves since.
Only where it no longer separates the part's entry from the others are all compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.llm.common import written
from couponlens.llm.whole_vectors import matrix, whole_vectors

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are held to this range, so that no distance is beyond a long at up to 4096 of them.
LARGEST = 1 << 24
#: Bounds are stored as 32-bit floats, a little below their value.
SHORTER = 1 - 1e-6

Codebooks = list[np.ndarray]  # of each part: entries x components


def moves(then: np.ndarray, now: np.ndarray) -> np.ndarray:
    """For each entry, how far any other entry lies from where it was."""
    net = np.sqrt(((now - then) ** 2).sum(1).astype(float))
    most, place = net.max(initial=0), int(net.argmax())
    other = np.delete(net, place).max(initial=0)
    return np.where(np.arange(len(net)) == place, other, most)


def nearest(values: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each row, its squared distance, and the distance to the next one."""
    squares = (values ** 2).sum(1)[:, None] - 2 * (values @ book.T) + (book ** 2).sum(1)
    codes = squares.argmin(1)  # the first of equal ones
    rows = np.arange(len(values))
    best = squares[rows, codes]
    if len(book) == 1:
        return codes, best, np.full(len(values), np.inf)
    squares[rows, codes] = np.iinfo(np.int64).max
    return codes, best, np.sqrt(squares.min(1).astype(float))


def assign(values: np.ndarray, history: list[np.ndarray], state: tuple | None) -> tuple[np.ndarray, ...]:
    """Codes, bounds and the bounds' rounds of one part, and squared distances to the codes' entries.

    ``history`` holds the part's codebook of every round so far.  ``state``
    holds codes, bounds and rounds from the round before.
    """
    book, now = history[-1], len(history) - 1
    if state is None:
        codes, squares, bounds = nearest(values, book)
        return codes.astype(np.uint8), (bounds * SHORTER).astype(np.float32), np.full(len(values), now, np.uint8), squares
    codes, bounds, stamps = (np.array(s) for s in state)
    squares = ((values - book[codes]) ** 2).sum(1)
    shrunk = bounds - np.stack([moves(then, book) for then in history[:-1]])[stamps, codes]
    unsure = np.flatnonzero(~(np.sqrt(squares.astype(float)) < shrunk * SHORTER))
    if len(unsure):
        found, best, other = nearest(values[unsure], book)
        codes[unsure], squares[unsure], stamps[unsure] = found, best, now
        bounds[unsure] = other * SHORTER
    return codes, bounds, stamps, squares


def part_columns(width: int, parts: int) -> list[slice]:
    """Near equal consecutive stretches of the components."""
    cuts = np.cumsum([0] + [len(p) for p in np.array_split(np.arange(width), parts)])
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def byte_rows(table: np.ndarray) -> pa.Array:
    """Each row of a matrix as bytes."""
    table = np.ascontiguousarray(table)
    ends = np.arange(len(table) + 1, dtype=np.int32) * (table.nbytes // max(len(table), 1))
    return pa.Array.from_buffers(pa.binary(), len(table), [None, pa.py_buffer(ends), pa.py_buffer(table)])


def from_bytes(column: pa.Array, kind: type) -> np.ndarray:
    """The matrix that :func:`byte_rows` was given."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def assigned(rows: DataFrame, width: int, parts: int, history: list[Codebooks]) -> DataFrame:
    """Rows ``id``, ``label``, ``x`` with the codes of the newest codebooks, ``error`` and what the next round needs."""
    columns = part_columns(width, parts)
    books = [[book[part] for book in history] for part in range(parts)]
    state = {"codes": np.uint8, "bounds": np.float32, "stamps": np.uint8}
    names = ["id", "label", "x", *state, "error"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(2), width).astype(np.int64)
                before = [from_bytes(c, kind) for c, kind in zip(batch.columns[3:], state.values())]
                found = [assign(x[:, c], books[part], tuple(b[:, part] for b in before) or None)
                         for part, c in enumerate(columns)]
                codes, bounds, stamps, squares = (np.stack(each, 1) for each in zip(*found))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], byte_rows(codes), byte_rows(bounds), byte_rows(stamps),
                                                  pa.array(squares.sum(1))], names=names)

    kinds = {name: rows.schema[name].dataType.simpleString() for name in names[:3]}
    given = [name for name in names[:-1] if name in rows.columns]
    return rows.select(*given).mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, x {kinds['x']}, "
                                               "codes binary, bounds binary, stamps binary, error long")


def moved(books: Codebooks, rows: DataFrame, width: int) -> Codebooks:
    """Codebooks whose entries are the floor of their parts' mean; entries without parts stay."""
    columns = part_columns(width, len(books))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), c.stop - c.start + 1), np.int64) for book, c in zip(books, columns)]
        for batch in batches:
            x, codes = matrix(batch.column(0), width).astype(np.int64), from_bytes(batch.column(1), np.uint8)
            for part, c in enumerate(columns):
                np.add.at(sums[part], codes[:, part], np.column_stack([np.ones(len(x), np.int64), x[:, c]]))
        for part, total in enumerate(sums):
            used = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(used), pa.int32()), pa.array(used.astype(np.int32)),
                 pa.array(total[used].tolist(), pa.list_(pa.int64()))], names=["part", "entry", "totals"])

    partial = rows.select("x", "codes").mapInArrow(run, "part int, entry int, totals array<long>")
    totals = (partial.select("part", "entry", F.posexplode("totals")).groupBy("part", "entry", "pos")
              .agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).groupBy("part", "entry")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("totals")))
    new = [book.copy() for book in books]
    for part, entry, found in totals.collect():  # at most one row for each entry
        count, *sums = (int(t.total) for t in found)
        new[part][entry] = [total // count for total in sums]
    return new


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row for each usable vector: its code and how far the code is from it.

    A component c counts as floor(256 * c).  The codebooks start as the parts of the vectors with
    the ``entries`` smallest ids (at most 256) and are improved for ``rounds`` rounds.  Columns:
    the id, ``code`` (two hex digits for each part), ``error`` (squared distance), ``label_error``
    (its sum over rows with the same label, nulls together) and ``codebooks_sha256`` (of all entries'
    components by part, entry and place, joined by commas).

    Vectors that are null or hold null or non-finite components take no part; shorter ones are
    filled up with zeros.  Where the components do not divide into equal parts, the first parts
    are longer.  Equal distances go to the first entry.  Repeated rows count each time; of equal
    ids the smallest vector comes first, and null ids come last.  An empty table gives no rows.
    """
    whole, width = whole_vectors(vectors, vector_col, id_col, label_col)
    held = F.transform("x", lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c)).cast("int"))
    rows = whole.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), held.alias("x"))
    smallest = rows.orderBy(F.asc_nulls_last("id"), "x").limit(entries).collect()
    first = np.array([r.x for r in smallest], np.int64).reshape(len(smallest), width)
    history = [[first[:, c] for c in part_columns(width, parts)]]
    for turn in range(rounds if smallest else 0):
        rows = written(assigned(rows, width, parts, history), f"codes-{turn}")
        history.append(moved(history[-1], rows, width))
    coded = assigned(rows, width, parts, history).select("id", "label", F.lower(F.hex("codes")).alias("code"), "error")
    coded = written(coded, "codes")
    # null labels share one group, and are told from labels by the flag
    by_label = [F.coalesce("label", F.lit(0).cast(rows.schema["label"].dataType)), F.col("label").isNull()]
    coded = coded.withColumn("_group", F.struct(*by_label))
    totals = coded.groupBy("_group").agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(n) for book in history[-1] for n in book.ravel().tolist())
    return coded.join(totals, "_group").select(
        F.col("id").alias(id_col), "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
