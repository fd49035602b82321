"""License phrases, notices and whole license texts in documents, found by votes for diagonals.

Every pair of adjacent words in a document is looked up, by hash, among the
word pairs of the templates.  A hit votes for the place in the document where
the template would start, its diagonal.  A whole copy puts all its votes on one
diagonal; words added or left out move later votes to a neighbouring one, so
each diagonal is judged together with its neighbours.  A span counts if enough
different places of the template are in it, each with its own words and near
its own place.  Only built-in column expressions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlens.llm.license_texts import TEXTS

#: Phrases whose every place is counted, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that may have a few words changed, with labels of their own.
NOTICES = {
    "gnu lesser general public license": "lgpl-notice",
    "gnu affero general public license": "agpl-notice",
    "mozilla public license": "mpl-notice",
    "licensed under the apache license version 2 0": "apache-2.0-notice",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-notice",
    "redistribution and use in source and binary forms with or without modification": "bsd-notice",
    "creative commons attribution": "creative-commons-notice",
    "all rights reserved": "rights-reserved",
}
NOTICES |= {text: f"spdx:{name}" for name, text in TEXTS.items()}
#: Share of a notice's word pairs that a span must hold, and words it may shift by to either side.
COVERAGE, SHIFT = 0.75, 2
#: Templates of more word pairs than this may shift by four times as much.
SHORT = 64

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(template: str) -> list[str]:
    """The words of a template, as those of documents are taken."""
    words = re.findall(WORDS, template.translate(str.maketrans(UPPER, LOWER)))
    if len(words) < 2:
        raise ValueError(f"a template needs at least two words: {template!r}")
    return words


def template_pairs(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every word pair of every template with its place; as large as the templates."""
    rows, number = [], 0
    for base, templates in ((True, phrases), (False, notices)):
        for text, label in templates.items():
            words, number = words_of(text), number + 1
            rows += [(" ".join(words[n:n + 2]), n, number, label, base, len(words) - 1) for n in range(len(words) - 1)]
    return (spark.createDataFrame(rows, "t_pair string, t_place int, template int, label string, base boolean, pairs int")
            .withColumn("t_hash", F.xxhash64("t_pair")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  coverage: float = COVERAGE, shift: int = SHIFT, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with what its whole text says about licenses.

    Columns: the id, ``n_words``, ``n_base`` (places of all phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, from
    0, else null), ``base_labels``, ``labels`` (notices included; both
    distinct, sorted and comma-joined) and ``score``, the largest share of a
    template found.  A-Z count as lower case; words are runs of digits,
    letters and characters beyond ASCII.  A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORDS), F.lit(0))
    split = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text"), words.alias("_words"))
    pairs = F.zip_with("_words", F.expr("slice(_words, 2, size(_words))"), lambda a, b: F.concat(a, F.lit(" "), b))
    # the last word has no pair: its null row stands for the document itself
    placed = split.select("_id", "_text", F.size("_words").cast("long").alias("n_words"),
                          F.posexplode_outer(pairs).alias("place", "pair")).withColumn("hash", F.xxhash64("pair"))
    templates = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))
    document = ["_id", "_text", "n_words"]
    votes = (placed.join(templates, (F.col("hash") == F.col("t_hash")) & (F.col("pair") == F.col("t_pair")), "left")
             .where(F.col("pair").isNull() | F.col("template").isNotNull())
             .select(*document, "template", "label", "base", "pairs", "t_place", (F.col("place") - F.col("t_place")).alias("start"))
             .repartition("_id", "_text"))
    # the places found on a diagonal, as bits of as many numbers as the longest template needs
    masks = [f"places_{n}" for n in range(1 + max(len(words_of(t)) - 2 for t in [*phrases, *notices]) // 64)]
    diagonals = votes.groupBy(*document, "template", "label", "base", "pairs", "start").agg(
        F.count("*").alias("votes"),
        *(F.bit_or(F.when(F.expr(f"t_place div 64 = {n}"), F.expr("shiftleft(1L, t_place % 64)"))).alias(mask)
          for n, mask in enumerate(masks)))
    near = (Window.partitionBy(*document, "template")
            .orderBy(F.col("start") * F.when(F.col("pairs") > SHORT, 1).otherwise(4)).rangeBetween(-4 * shift, 4 * shift))
    found_places = sum(F.coalesce(F.bit_count(F.bit_or(mask).over(near)), F.lit(0)) for mask in masks)
    # rows that repeat a document vote together, so votes count by the document's own rows
    rows = F.max(F.when(F.col("template").isNull(), F.col("votes"))).over(Window.partitionBy(*document))
    spans = (diagonals.withColumn("share", found_places / F.col("pairs")).withColumn("_rows", rows)
             .withColumn("whole", F.col("votes") >= F.col("_rows") * F.col("pairs")))
    is_phrase = F.col("base") & F.col("whole")
    is_notice = ~F.col("base") & (F.col("share") >= coverage)

    def labels(kept):
        return F.concat_ws(",", F.array_sort(F.collect_set(F.when(kept, F.col("label")))))

    found = spans.groupBy(*document, "_rows").agg(
        F.count(F.when(is_phrase, 1)).alias("n_base"),
        F.min(F.when(is_phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(is_phrase, F.col("start"))).cast("long").alias("last_word"),
        labels(is_phrase).alias("base_labels"), labels(is_phrase | is_notice).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
    return (found.withColumn("_row", F.explode(F.expr("array_repeat(0, int(_rows))")))
            .withColumnRenamed("_id", id_col).drop("_text", "_rows", "_row"))
