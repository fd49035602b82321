"""The operators of this package over the tables of a data folder.

Every function takes a Spark session and the folder and returns a DataFrame
over all rows of its table: ``documents`` (``doc_id, text, lang, source,
n_chars``), ``labels`` (``doc_id, quality``), ``pages`` (``page_id, url,
html``) or ``embeddings`` (``vec_id, embedding``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.llm import (bpe, codebooks, exact_copies, language, licenses, near_copies, packing, quality, shards,
                            token_files, vector_search, web_archive, whitening)
from couponlens.sources.tables import read_table

#: Of so many parts of the labelled documents one is held out, to measure by.
LANGUAGE_PARTS, QUALITY_PARTS = 4, 3


def in_part(parts: int, part: int) -> Column:
    """Whether a document falls in one of ``parts`` equal parts, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def web_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, equal ones as revisits, and reads the records back."""
    return web_archive.archived_pages(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes, with equal texts together."""
    return shards.shard_documents(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = in_part(LANGUAGE_PARTS, 2)
    samples = language.labelled_sample(docs.where(~held_out))
    found = language.identify_languages(docs, samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "letters", "phrase_letters")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return bpe.encode_texts(read_table(spark, folder, "documents"), bpe.default_vocabulary(), digests=True)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_copies.find_copies(read_table(spark, folder, "documents"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of every document lie in sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), bpe.default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    held_out = in_part(QUALITY_PARTS, 1)
    labels = read_table(spark, folder, "labels").where(~held_out)
    scores = quality.classify_quality(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document and its number of links."""
    return near_copies.near_copies(read_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors along their four strongest principal components, at unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of sixteen bytes for every vector and how far it is from the vector."""
    return codebooks.compress_vectors(read_table(spark, folder, "embeddings"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to compact files and reads them back."""
    stored = token_files.stored_tokens(read_table(spark, folder, "documents"), bpe.default_vocabulary())
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
