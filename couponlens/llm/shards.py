"""Shards of near equal size that never split a group of equal texts.

Groups are dealt out from the largest to the smallest, each to the shard with
the least load so far.  Groups of about the same size are interchangeable, so
the dealing needs only how many groups there are in each of a fixed number of
size classes; Spark then finds each group's place among those of its class.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.llm.common import written
from couponlens.operators.prefix import running_total_before

SHARDS = 8
#: Sizes that agree in so many leading bits share a class; smaller ones are exact.
SIZE_BITS = 10


def deal(classes: list[tuple[int, int, int]], shards: int) -> list[tuple[int, list[int]]]:
    """How many groups of each class every shard gets.

    ``classes`` holds (class, groups, bytes), from the largest groups to the
    smallest.  All groups of a class are taken to have its mean size.
    """
    loads = [(0.0, shard) for shard in range(shards)]
    dealt = []
    for name, groups, total in classes:
        size, counts = total / groups, [0] * shards
        # as many as fit below the level that all shards reach together need no queue
        level, filled = 0.0, sorted(loads)
        for n in range(1, shards + 1):
            level = (total + sum(load for load, _ in filled[:n])) / n
            if n == shards or level <= filled[n][0]:
                break
        for load, shard in loads:
            counts[shard] = max(0, int((level - load) / size))
        loads = [(load + counts[shard] * size, shard) for load, shard in loads]
        heapq.heapify(loads)
        for _ in range(groups - sum(counts)):
            load, shard = heapq.heappop(loads)
            counts[shard] += 1
            heapq.heappush(loads, (load + size, shard))
        dealt.append((name, counts))
    return dealt


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus one; null counts as empty.  Shards
    are near equal in bytes (law ``bytes``) as far as groups of equal texts,
    which stay together, allow.  Slots count from 0 in each shard, by id.
    ``grown_shard`` is null: with another shard, documents may move anywhere.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = written(docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("_text")), "sizes")
    bits = F.greatest(F.floor(F.log2("_bytes")) - SIZE_BITS, F.lit(0)).cast("int")
    groups = (rows.groupBy("_text").agg(F.sum("size").alias("_bytes")).withColumn("_bits", bits)
              .withColumn("_class", F.expr("-shiftleft(shiftright(_bytes, _bits), _bits)"))
              .withColumn("_one", F.lit(1)).withColumn("_order", F.struct("_class", "_text")).drop("_bits"))
    groups = written(running_total_before(groups, "_order", "_one", "_rank"), "groups")
    # at most 2 ** SIZE_BITS classes for each power of two
    classes = [tuple(r) for r in groups.groupBy("_class").agg(F.count("*"), F.sum("_bytes")).orderBy("_class").collect()]
    plan, start = [], 0
    for (name, count, _), (_, counts) in zip(classes, deal(classes, shards)):
        ends = [start + sum(counts[:n + 1]) for n in range(shards)]
        plan.append((name, ends))
        start += count
    ends = spark.createDataFrame(plan, "_class long, _ends array<long>")
    placed = (groups.join(F.broadcast(ends), "_class")
              .select("_text", F.size(F.filter("_ends", lambda end: end <= F.col("_rank"))).alias("shard")))
    sharded = (rows.join(placed, "_text").drop("_text").withColumn("_one", F.lit(1))
               .withColumn("_order", F.struct("shard", id_col)))
    sharded = written(running_total_before(sharded, "_order", "_one", "_place"), "sharded")
    counts, before, firsts = dict(sharded.groupBy("shard").count().collect()), 0, []
    for shard in range(shards):
        firsts.append(before)
        before += counts.get(shard, 0)
    first = F.element_at(F.array(*map(F.lit, firsts)), F.col("shard") + 1)
    return sharded.select(id_col, "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          (F.col("_place") - first).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
