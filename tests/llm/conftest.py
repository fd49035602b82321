"""Rows for the tests of this folder; all texts are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

ODD_TEXTS = [None, "", " ", "a", "a", "one two", "One  TWO", "x" * 30_000, "word " * 5_000, "été – naïve 東京 🎉",
             "\x00\x1c  \x85", "<|endoftext|> inside", "same text here", "same text here", "same text here"]

OWN_COLUMNS = ["id", "_id", "_text", "digest", "owner", "_gone", "n", "score", "predicted", "lang_pred"]


@pytest.fixture
def odd_docs(spark):
    """Odd documents, with a repeated row, a null id and columns named like those of results."""
    rows = [(n, text, None if n % 3 else "en", f"src{n % 2}", n, "own") for n, text in enumerate(ODD_TEXTS)]
    rows += [rows[-1], (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "size string").withColumnsRenamed({"size": "label"}).withColumns(
        {name: F.lit("own") for name in OWN_COLUMNS}).repartition(3)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def small_docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
