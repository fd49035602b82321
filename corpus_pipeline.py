"""From raw documents to packed training sequences.

Low-quality documents go first, then those in no known language, copies and
near copies; what stays is packed.  Each stage takes the session, the documents
that the stage before it kept and the data folder, and all but the last return
documents with the columns they came with.  Between stages the documents are
written to the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.llm import bpe, exact_copies, language, near_copies, packing, quality
from couponlens.llm.common import without, written
from couponlens.sources.tables import read_table

#: Text of a known language falls into phrases of at least so many letters on average.
LEAST_PHRASE_LETTERS = 2.0


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier takes for low quality.

    All stay unless labels of both kinds are known for some of them.
    """
    labels = read_table(spark, sf_dir, "labels")
    known = labels.join(docs.select("doc_id"), "doc_id", "left_semi").agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
    if known.where("low < high").isEmpty():
        return docs
    scores = quality.classify_quality(docs, labels)
    return without(docs, scores.where("predicted = 0"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that resemble no labelled language.

    All stay where no document has a known language.
    """
    samples = language.labelled_sample(docs)
    if not samples:
        return docs
    found = language.identify_languages(docs, samples)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("phrase_letters") >= LEAST_PHRASE_LETTERS)
    return without(docs, found.where(~known))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each class of near duplicates."""
    return near_copies.drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens; returns their pieces."""
    return packing.pack_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
