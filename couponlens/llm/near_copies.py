"""Near duplicates: documents whose sets of word shingles have a high Jaccard index.

Each document gets one MinHash signature for each tree of an LSH forest.  A
tree is the sorted prefix trie of its signatures: documents below the same
node share that prefix.  Matching starts at full depth and the prefix is
shortened until a pair at the threshold meets in some tree with the asked
probability.  That depth follows from the threshold and the number of trees,
so it is the same for all documents.  Documents are dealt to blocks, next to the
smallest document that they meet, and two blocks are compared exactly if some
node holds documents of both.  The smaller block then visits the larger one, and
blocks grow with the root of their group, so that a large group spreads over many
tasks without each document going to most of them.  Pairs themselves are never
written, only each document's number of links and the links that hold a class
together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlens.llm.common import batch_of, without, written

SHINGLE_WORDS, THRESHOLD = 5, 0.8
TREES, FULL_DEPTH, RECALL = 32, 12, 0.999
#: Most characters of text in one block, and documents in one before its group is cut.
BLOCK_CHARS, BLOCK_DOCUMENTS = 4_000_000, 64
#: Documents compared at once with as many others.
TILE = 1024
MOST_KEPT_WORDS = 400_000


def prefix_depth(threshold: float, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix at which pairs at the threshold still meet with ``recall``."""
    depth = FULL_DEPTH
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


class WordHashes(dict):
    """64-bit hashes by word; a missing word is hashed first."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_KEPT_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    """The hashes kept by this Python worker."""
    return WordHashes()


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, ignoring case.

    A shorter text is one run of all its words; a text without words has none.
    """
    found = text.lower().split()
    hashes = np.fromiter(map(word_hashes().__getitem__, found), np.uint64, len(found))
    if not len(hashes):
        return hashes
    run = min(words, len(hashes))
    mixed = np.zeros(len(hashes) - run + 1, np.uint64)
    for n in range(run):
        mixed = (mixed ^ hashes[n:n + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


class Forest:
    """MinHash functions of all trees, cut to one prefix depth."""

    def __init__(self, trees: int, depth: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.trees, self.depth = trees, depth
        self.factor = draw.integers(0, 1 << 32, (trees * depth, 1), np.uint32) | np.uint32(1)
        self.offset = draw.integers(0, 1 << 32, (trees * depth, 1), np.uint32)

    def nodes(self, found: np.ndarray) -> list[int]:
        """The trie node of each tree that a set of shingles falls under, as a hash."""
        short = (found >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(short), 2048):
            np.minimum(least, (short[start:start + 2048] * self.factor + self.offset).min(1), out=least)
        prefixes = least.reshape(self.trees, self.depth)
        return [xxhash.xxh64_intdigest(row.tobytes(), tree) - (1 << 63) for tree, row in enumerate(prefixes)]


def signatures(docs: DataFrame, words: int, trees: int, depth: int, id_col: str, text_col: str) -> DataFrame:
    """Each row's id, a 128-bit hash of its shingle set, its characters and trie nodes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest(trees, depth)
        for batch in batches:
            sets, chars, nodes = [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = shingles(text, words)
                sets.append(xxhash.xxh128_digest(found.tobytes()))
                chars.append(len(text))
                nodes.append(forest.nodes(found) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.binary()), pa.array(chars, pa.int64()),
                 pa.array(nodes, pa.list_(pa.int64()))], names=["id", "same", "chars", "nodes"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, same binary, chars long, nodes array<long>")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of links ``a``, ``b``: rows ``id``, ``component`` (its smallest id).

    Every round each node joins its smallest neighbour and joined nodes become
    one.  Every other round "smallest" goes by a hash, so that long chains
    shrink as fast as stars do.  Nodes without a link have no row.
    """
    def both(e: DataFrame) -> DataFrame:
        return e.where("a != b").select("a", "b").union(e.where("a != b").select("b", "a")).distinct()

    left, found, turn = written(both(edges), "links"), None, 0
    while not left.isEmpty():
        order = (lambda c: F.struct(F.col(c))) if turn % 2 == 0 else (
            lambda c, t=turn: F.struct(F.xxhash64(F.col(c), F.lit(t)), F.col(c)))
        joins = written(left.groupBy("a").agg(F.min_by("b", order("b")).alias("b"))
                        .select(F.col("a").alias("node"), F.when(order("b") < order("a"), F.col("b"))
                                .otherwise(F.col("a")).alias("to")), "joins")
        found = joins.select(F.col("node").alias("id"), F.col("to").alias("component")) if found is None else written(
            found.join(joins, found.component == joins.node, "left")
            .select("id", F.coalesce("to", "component").alias("component")), "components")
        ends = (left.join(joins.toDF("a", "to_a"), "a").join(joins.toDF("b", "to_b"), "b")
                .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
        left, turn = written(both(ends), "links"), turn + 1
    if found is None:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = found.groupBy("component").agg(F.min("id").alias("_least"))
    return found.join(smallest, "component").select("id", F.col("_least").alias("component"))


COMPARED = pa.schema([("id", pa.int64()), ("hub", pa.int64()), ("links", pa.int64())])
#: Documents by id: how many copies each stands for, and its shingles.
Documents = dict[int, tuple[int, np.ndarray]]


def in_common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each on the right."""
    n, sets = len(left) + len(right), left + right
    values, owners = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    group = np.cumsum(np.append(True, values[1:] != values[:-1])[:len(values)]) - 1
    on_right = owners >= len(left)
    both = (np.bincount(group, on_right) > 0) & (np.bincount(group, ~on_right) > 0)
    owners, group = owners[both[group]], (np.cumsum(both) - 1)[group[both[group]]]
    common = np.zeros((len(left), len(right)), np.float32)
    width = max(1, 8_000_000 // n)  # shingles at once, so that the matrix stays small
    for first in range(0, int(both.sum()), width):
        start, end = np.searchsorted(group, (first, first + width))
        has = np.zeros((n, min(width, int(group[-1]) + 1 - first)), np.float32)
        has[owners[start:end], group[start:end] - first] = 1
        common += has[:len(left)] @ has[len(left):].T
    return common


def compare(left: Documents, right: Documents, threshold: float) -> Iterator[tuple]:
    """Links between documents on the left and on the right, which may be the same ones.

    Gives for each linked document the smallest id that links tie it to here and the
    number of documents, copies included, that it links to.
    """
    sides = [(np.array(list(side)), np.array([copies for copies, _ in side.values()]),
              [found for _, found in side.values()]) for side in (left, right)]
    (ids, copies, sets), (other_ids, other_copies, other_sets) = sides
    common = in_common(sets, other_sets)
    sizes, other_sizes = (np.array([len(s) for s in found]) for found in (sets, other_sets))
    linked = common >= threshold * (sizes[:, None] + other_sizes[None, :] - common) - 1e-6
    linked &= ids[:, None] != other_ids[None, :]
    hub, other_hub, none = ids, other_ids, np.iinfo(np.int64).max
    while True:  # the smallest id that a row is tied to, over any number of links
        least = np.minimum(hub, np.where(linked, other_hub[None, :], none).min(1))
        other_least = np.minimum(other_hub, np.where(linked, least[:, None], none).min(0))
        if (least == hub).all() and (other_least == other_hub).all():
            break
        hub, other_hub = least, other_least
    found = [(ids, hub, linked @ other_copies)]
    if left is not right:
        found.append((other_ids, other_hub, copies @ linked))
    for rows in found:
        yield from (row for row in zip(*(column.tolist() for column in rows)) if row[2])


def _compared(words: int, threshold: float):
    def tiles(side: Documents) -> list[Documents]:
        rows = sorted(side.items())
        return [dict(rows[n:n + TILE]) for n in range(0, len(rows), TILE)]

    def finish(share: int, residents: Documents, guests: Documents) -> Iterator[pa.RecordBatch]:
        at_home, visiting = tiles(residents), tiles(guests)
        for n, tile in enumerate(at_home):
            # residents meet one another where the first guests come
            for other in visiting + (at_home[n:] if share == 0 else []):
                found = list(compare(tile, other, threshold))
                if found:
                    yield batch_of(found, COMPARED)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sides = None, ({}, {})
        for batch in batches:
            for host, share, guest, i, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (host, share) != key:
                    if key:
                        yield from finish(key[1], *sides)
                    key, sides = (host, share), ({}, {})
                sides[guest][i] = copies, shingles(text or "", words)
        if key:
            yield from finish(key[1], *sides)
    return run


def block_of(group: str, part: Column) -> Column:
    return F.xxhash64(group, part.cast("long"))


def in_blocks(texts: DataFrame, block_chars: int, block_documents: int) -> DataFrame:
    """Documents that share a node with others: ``id``, ``copies``, ``chars``, their shared ``nodes`` and a ``block``.

    Those with the same smallest neighbour, ``nearest``, share a block, or are dealt to several ``parts`` where they are
    many.  Parts grow in number and in size with the root of the group.
    """
    under = texts.select("id", "copies", "chars", F.explode("nodes").alias("node"))
    shared = under.groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = written(under.join(shared, "node").groupBy("id").agg(
        F.max("copies").alias("copies"), F.max("chars").alias("chars"), F.min("first").alias("nearest"),
        F.collect_set("node").alias("nodes")), "met")
    parts = met.groupBy("nearest").agg(F.greatest(F.lit(1), F.ceil(F.sum("chars") / block_chars), F.ceil(
        F.sqrt(F.count("*") / block_documents))).alias("parts"))
    return written(met.join(parts, "nearest").select(
        "id", "copies", "chars", "nodes", "nearest", "parts",
        block_of("nearest", F.pmod(F.xxhash64("id"), "parts")).alias("block")), "blocks")


def visits(blocks: DataFrame, block_chars: int) -> DataFrame:
    """Where each ``block`` is compared: at its ``host``, as a ``guest`` (1) or at home (0).

    Of two blocks that meet, the one with fewer documents is the guest.  A host's guests come in as many ``shares`` as
    keep each about as large as the host.  Parts of a group all meet; others do if they share a node.
    """
    reached = blocks.select("nearest", "block", F.explode("nodes").alias("node")).distinct()
    other = reached.toDF("other_nearest", "other", "node")
    near = reached.join(other, "node").where("nearest < other_nearest").select("block", "other").distinct()
    cut = blocks.where("parts > 1").select("nearest", "parts").distinct().select(
        "nearest", F.explode(F.sequence(F.lit(1), F.col("parts") - 1)).alias("n"))
    cut = cut.select("nearest", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("m"))
    two = near.union(cut.select(block_of("nearest", F.col("n")), block_of("nearest", F.col("m"))))
    sizes = written(blocks.groupBy("block").agg(F.count("*").alias("docs"), F.sum("chars").alias("chars")), "block-sizes")
    size = F.struct("docs", "block", "chars")
    pairs = (two.join(sizes.select("block", size.alias("a")), "block")
             .join(sizes.select(F.col("block").alias("other"), size.alias("b")), "other")
             .select(F.greatest("a", "b").alias("host"), F.least("a", "b").alias("guest")))
    pairs = written(pairs.select(F.col("host.block").alias("host"), "guest.*"), "visits")
    guests = pairs.groupBy(F.col("host").alias("block")).agg(F.sum("docs").alias("guests"), F.sum("chars").alias("guest_chars"))
    hosts = sizes.join(guests, "block", "left").where("docs > 1 or guests > 0").select(
        F.col("block").alias("host"), F.coalesce(F.greatest(
            F.lit(1), F.ceil(F.col("guests") / F.greatest("docs", F.lit(BLOCK_DOCUMENTS))),
            F.ceil(F.col("guest_chars") / block_chars)), F.lit(1)).alias("shares"))
    return pairs.join(hosts, "host").select("block", "host", "shares", F.lit(1).alias("guest")).union(
        hosts.select("host", "host", "shares", F.lit(0)))


def dealt(blocks: DataFrame, block_chars: int) -> DataFrame:
    """One row for each document and each ``share`` of a ``host`` where it is compared."""
    # guests go to one share, residents to each
    share = F.when(F.col("guest") == 1, F.array(F.pmod(F.xxhash64("id"), "shares"))).otherwise(
        F.sequence(F.lit(0), F.col("shares") - 1))
    return blocks.select("id", "block", "copies").join(visits(blocks, block_chars), "block").select(
        "host", F.explode(share).alias("share"), "guest", "id", "copies")


def near_copies(docs: DataFrame, threshold: float = THRESHOLD, words: int = SHINGLE_WORDS,
                trees: int = TREES, recall: float = RECALL, block_chars: int = BLOCK_CHARS,
                block_documents: int = BLOCK_DOCUMENTS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``class_id`` and ``links``.

    Documents that links tie together, over any number of steps, share a
    class, named by its smallest id; ``links`` counts the other documents at
    or above the threshold, equal ones included.  Texts without words equal
    one another only.  Ids should be unique: rows that share an id share its
    class.  A null id is linked to equal texts only.
    """
    depth = prefix_depth(threshold, trees, recall)
    signed = written(signatures(docs, words, trees, depth, id_col, text_col), "signatures")
    # one document stands for all with the same set of shingles
    texts = written(signed.groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.min_by("nodes", "id").alias("nodes"),
        F.min_by("chars", "id").alias("chars")), "texts")
    blocks = in_blocks(texts.where("id is not null"), block_chars, block_documents)
    compared = written(
        dealt(blocks, block_chars)
        .join(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "id")
        .select("host", "share", "guest", "id", "copies", "text")
        .repartition("host", "share").sortWithinPartitions("host", "share")
        .mapInArrow(_compared(words, threshold), "id long, hub long, links long"), "compared")
    classes = components(compared.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    named = (texts.select("same", "id", "copies").join(classes, "id", "left").join(links, "id", "left")
             .select("same", F.coalesce("component", "id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return signed.select(F.col("id").alias(id_col), "same").join(named, "same").drop("same")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class: that with the smallest id.

    Rows that repeat the staying id, and rows without an id, all stay.
    """
    found = near_copies(docs, id_col=id_col, text_col=text_col, **options)
    return without(docs, found.where(F.col(id_col) != F.col("class_id")), id_col)
