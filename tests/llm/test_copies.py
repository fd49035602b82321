"""Exact and near duplicates against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from couponlens.llm import near_copies as near
from couponlens.llm.exact_copies import OwnerTrie, drop_copies, find_copies, merge_owner


@pytest.mark.parametrize("max_bytes", [2_000, 10 ** 9])
def test_trie_finds_owners_also_when_it_spills(max_bytes):
    draw, trie, expected = random.Random(1), OwnerTrie(max_bytes), {}
    for n in range(4000):
        text = b"common start " * draw.randrange(2) + bytes(draw.choices(b"ab", k=draw.randrange(12)))
        owner = [draw.choice([n, None]), 1, 1, text[:3]]
        trie.insert(text, owner)
        expected[text] = merge_owner(expected.get(text), owner)
    found = list(trie.owners())
    assert len(found) == len(expected) and dict(found) == expected


def test_largest_id_of_each_text_stays(odd_docs, no_docs):
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[r.text or ""].append(r.doc_id)
    texts = {i: text for text, ids in groups.items() for i in ids}
    found = find_copies(odd_docs).collect()
    assert len(found) == odd_docs.count()
    for r in found:
        ids = groups[texts[r.doc_id]]
        assert (r.group_size, r.keep_id) == (len(ids), max((i for i in ids if i is not None), default=None))
        assert r.kept == (r.doc_id == r.keep_id)
    left = drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert Counter(r.text or "" for r in left.collect()) == Counter(groups.keys())
    assert find_copies(no_docs).count() == 0 and drop_copies(no_docs).count() == 0


def jaccard(a: str, b: str) -> float:
    def runs(text):
        words = text.lower().split()
        return {tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set()
    x, y = runs(a), runs(b)
    return len(x & y) / len(x | y) if x | y else 1.0


@pytest.mark.parametrize("block_documents", [7, 1000])
def test_links_and_classes_match_all_pairs(spark, block_documents):
    draw, texts = random.Random(5), []
    for _ in range(6):  # made-up texts with a few words changed in each copy
        words = [f"w{draw.randrange(500)}" for _ in range(120)]
        for _ in range(12):
            changed = list(words)
            for _ in range(draw.randrange(4)):
                changed[draw.randrange(120)] = f"c{draw.randrange(10 ** 6)}"
            texts.append(" ".join(changed))
    texts += ["short text", "Short  text", "", texts[0], "other words in this one here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if jaccard(texts[a], texts[b]) >= 0.8]
    links, parent = Counter(i for p in pairs for i in p), list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in pairs:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    found = {r.doc_id: r for r in near.near_copies(docs, block_documents=block_documents).collect()}
    assert {i: r.links for i, r in found.items()} == {i: links[i] for i in range(len(texts))}
    assert {i: r.class_id for i, r in found.items()} == {i: top(i) for i in range(len(texts))}


def test_documents_of_a_large_group_are_not_sent_to_every_block(spark):
    def sent(n: int) -> int:
        # most documents share each of six nodes, the others one of a few smaller ones
        nodes = F.array(*[F.when(F.pmod(F.xxhash64("id", F.lit(tree)), F.lit(3)) > 0, tree).otherwise(
            100 + 10 * tree + F.pmod("id", F.lit(9))).cast("long") for tree in range(6)])
        texts = spark.range(n).select("id", F.lit(1).alias("copies"), F.lit(10).alias("chars"), nodes.alias("nodes"))
        return near.dealt(near.in_blocks(texts, 10 ** 9, 4), 10 ** 9).count()
    assert sent(2048) < 10 * sent(512)  # 16 times with the square, 8 with the root of the group


def test_odd_rows_have_a_class_each(odd_docs, no_docs):
    assert near.near_copies(odd_docs).count() == odd_docs.count()
    assert near.near_copies(no_docs).count() == 0
    left = near.drop_near_copies(odd_docs)
    assert left.columns == odd_docs.columns and left.where("text = 'same text here'").select("doc_id").distinct().count() == 1


def test_long_chains_form_one_component(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in near.components(edges).collect()}
    assert found == {n: 0 for n in range(41)} | {100: 100, 101: 100}
