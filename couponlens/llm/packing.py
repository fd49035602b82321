"""Packing of tokenised documents into sequences of a fixed length.

All documents are laid end to end and the row of tokens is cut every
``length`` tokens, so that only the last sequence is ever padded.  The first
pass writes each document's ids with the tokens before it in its partition;
the sums over partitions then give every partition, and so every document,
its place in the whole row.  A document that lies across a cut gives one
piece for each sequence it touches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlens.llm.bpe import PIECES, Vocabulary, encoder
from couponlens.llm.common import written

ID_BYTES = 4


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level vocabulary file as a fast encoder, built once in each worker."""
    vocabulary = Vocabulary(path)
    to_id = dict(zip(vocabulary.tokens, vocabulary.ids))
    made_in_order = [to_id[t] for t in vocabulary.tokens[256:]]
    if made_in_order != sorted(made_in_order):
        raise ValueError(f"{path}: ids do not follow the order of merges")
    return tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=to_id,
                             special_tokens=vocabulary.special)


def encode(vocabulary: str, text: str) -> np.ndarray:
    """Ids of a text; strings of special tokens become their ids."""
    try:
        return tokenizer(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern matcher gives up on hundreds of thousands of spaces in a row
        return encoder(vocabulary).encode(text)


def token_rows(docs: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Every document's ids with ``end_id`` after them, in the order they are read.

    Columns: the id, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``part`` (the partition) and ``before`` (tokens before it in the partition).
    A null text has no ids but the last.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, counts, starts = [], [], []
            for text in batch.column(1):
                found = np.append(encode(vocabulary, text.as_py() or ""), end_id)
                ids.append(found.astype("<u4").tobytes())
                counts.append(len(found))
                starts.append(before)
                before += len(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array([part] * len(ids), pa.int64()), pa.array(starts, pa.int64())],
                names=[id_col, "ids", "doc_tokens", "part", "before"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, ids binary, doc_tokens long, part long, before long")


def pack(tokens: DataFrame, length: int, id_col: str = "doc_id") -> DataFrame:
    """Pieces of the rows of :func:`token_rows`, which must be a written table.

    Columns: the id, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` of the piece, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  Sequences are full but for the last one.
    An empty table gives no pieces; repeated rows are packed like others.
    """
    parts = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each partition of the written table, however many documents it has
    offsets = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))
    first = F.col("part_start") + F.col("before")
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("_first", first)
    last_sequence = F.floor((F.col("_first") + F.col("doc_tokens") - 1) / length)
    cut = placed.select("*", F.explode(F.sequence(F.floor(F.col("_first") / length), last_sequence))
                        .alias("sequence_id"))
    start = F.greatest(F.col("sequence_id") * length - F.col("_first"), F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * length - F.col("_first"), F.col("doc_tokens"))
    ids = F.substring("ids", (start * ID_BYTES + 1).cast("int"), ((end - start) * ID_BYTES).cast("int"))
    return cut.select(id_col, start.alias("start"), (end - start).alias("length"), ids.alias("ids"),
                      "doc_tokens", "sequence_id",
                      (F.col("_first") + start - F.col("sequence_id") * length).alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenises documents, writes the ids to the scratch folder and packs them."""
    return pack(written(token_rows(docs, vocabulary, end_id, id_col, text_col), "tokens"), length, id_col)
