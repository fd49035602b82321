"""Exact top-k search by integer inner product.

Vectors are cut into slices of their components, and a uniform threshold
bounds what a slice must show.  First every block of vectors gives each query
the best of its slices, scored in full; the k-th best of all of these is a
score that the answer reaches.  A vector that reaches it has at least one
slice with an equal share of it.  So in a second pass only entries with such a
slice are collected, and only for them are the other slices resolved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlens.llm.common import batch_of, written

SLICES, BLOCK_ROWS = 2, 1024
#: Vectors are searched in at least so many parts, and in more where a part would hold more blocks than this.
LEAST_PARTS, PART_BLOCKS = 64, 256
SCALE = 1024
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
BLOCKS = pa.schema([("width", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("cutoffs", pa.binary())])


def whole_components(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Usable vectors: id not null, at least one component, all of them finite."""
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad & (F.size(vector_col) > 0))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")))


def in_blocks(vectors: DataFrame) -> DataFrame:
    """Rows ``id``, ``vector``, ``cutoff`` packed into matrices of whole numbers."""
    def block(width: int, rows: list[tuple]) -> tuple:
        ids, vectors, cutoffs = zip(*rows)
        whole = np.clip(np.floor(SCALE * np.array(vectors, np.float64)), -2.0 ** 62, 2.0 ** 62)
        return width, np.array(ids, np.int64).tobytes(), whole.tobytes(), np.array(cutoffs, np.float64).tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows = held.setdefault(len(row[1]), [])
                rows.append(row)
                if len(rows) == BLOCK_ROWS:
                    yield batch_of([block(len(row[1]), held.pop(len(row[1])))], BLOCKS)
        for width, rows in held.items():
            yield batch_of([block(width, rows)], BLOCKS)

    return vectors.select("id", "vector", "cutoff").mapInArrow(
        run, "width int, ids binary, vectors binary, cutoffs binary")


def best_of(scores: np.ndarray, ids: np.ndarray, k: int, repeated: bool = False) -> np.ndarray:
    """Columns of the k best scores, ties to the smaller id; none that is -inf, and each of ``repeated`` ids once."""
    there = np.flatnonzero(scores > -np.inf)
    if len(there) > k and not repeated:
        bound = np.partition(scores[there], len(there) - k)[len(there) - k]
        there = there[scores[there] >= bound]
    order = there[np.lexsort((ids[there], -scores[there]))]
    if repeated:
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    return order[:k]


def search_block(ids, vectors, query_ids, queries, cutoffs, k: int, slices: int, first: bool) -> list[tuple]:
    """Entries of one block of vectors for one block of queries."""
    parts = np.array_split(np.arange(vectors.shape[1]), slices)
    partial = [queries[:, p] @ vectors[:, p].T for p in parts]
    found, repeated = [], len(np.unique(ids)) < len(ids)
    for n, query in enumerate(query_ids):
        other = ids != query
        if first:  # the best entries of every slice
            wanted = np.unique(np.concatenate([best_of(np.where(other, s[n], -np.inf), ids, k, repeated) for s in partial]))
        else:  # every entry with its share of the cutoff in some slice
            wanted = np.flatnonzero(other & np.logical_or.reduce([s[n] >= np.floor(cutoffs[n] / slices) for s in partial]))
        total = sum(s[n, wanted] for s in partial)
        if not first:
            wanted, total = wanted[total >= cutoffs[n]], total[total >= cutoffs[n]]
        if np.abs(total).max(initial=0) >= 2.0 ** 52:  # beyond what doubles hold exactly
            total = np.array([sum(int(a) * int(b) for a, b in zip(queries[n], vectors[w])) for w in wanted], object)
            total = np.clip(total, -2 ** 63, 2 ** 63 - 1)
        best = best_of(total.astype(np.float64), ids[wanted], k, repeated)
        found += [(int(query), int(ids[wanted[b]]), int(total[b])) for b in best]
    return found


def _searched(k: int, slices: int, first: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, vectors, query_ids, queries, cutoffs in zip(*(c.to_pylist() for c in batch.columns)):
                rows = search_block(np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, width),
                                    np.frombuffer(query_ids, np.int64), np.frombuffer(queries).reshape(-1, width),
                                    np.frombuffer(cutoffs), k, slices, first)
                if rows:
                    yield batch_of(rows, FOUND)
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, slices: int = SLICES,
          least_parts: int = LEAST_PARTS, part_blocks: int = PART_BLOCKS,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner product for each query, exactly.

    Every component x counts as floor(1024 * x).  Columns: ``query_id``,
    ``rank`` from 1, ``vec_id``, ``score``; ties go to the smaller id.  A
    query's own id is no candidate.  Vectors that are null, empty or hold a
    null or non-finite component take no part; vectors of other lengths than
    the query's are not compared with it.  Rows that repeat an id count as one
    match, with the best of their scores.
    """
    packed_vectors = written(in_blocks(whole_components(vectors, id_col, vector_col).withColumn("cutoff", F.lit(0.0))), "vectors")
    parts = max(least_parts, -(-packed_vectors.count() // part_blocks))
    blocks = packed_vectors.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    asked = whole_components(queries, id_col, vector_col).dropDuplicates(["id"])

    def search(asked: DataFrame, first: bool) -> DataFrame:
        # each block of queries goes to every part, where it meets the blocks of vectors once
        packed = in_blocks(asked).select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "cutoffs",
                                         F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"))
        return (blocks.drop("cutoffs").join(packed, ["part", "width"])
                .select("width", "ids", "vectors", "query_ids", "queries", "cutoffs")
                .mapInArrow(_searched(k, slices, first), "query_id long, vec_id long, score long"))

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    local = ranked(search(asked.withColumn("cutoff", F.lit(float("-inf"))), True))
    cutoffs = (local.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("cutoff"))
               .where(F.col("n") == k).drop("n"))
    bounded = (asked.join(cutoffs, asked.id == cutoffs.query_id, "left")
               .select("id", "vector", F.coalesce("cutoff", F.lit(float("-inf"))).alias("cutoff")))
    return ranked(search(bounded, False)).select("query_id", "rank", "vec_id", "score")
