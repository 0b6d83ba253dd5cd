"""Rows for the tests of text operators."""

from __future__ import annotations

import os

import pytest

# Made-up documents with the odd cases that every operator meets: NULLs, empty and long texts, repeats and ties.
ODD_ROWS = [
    (3, "One two  three\tfour five", "a", "en"), (1, "One two three four five", "a", "en"), (1, "One two three four five", "a", "en"),
    (7, None, None, "en"), (5, "", "b", None), (6, " ", "b", None), (None, "an id is missing here", "b", "fr"),
    (8, "long " * 9000 + "tail", "a", "en"), (9, "naïve 😀 text, with 'marks'...\n  and lines\x00", "c", "fr"), (1, "same id, other text", "c", "fr"),
]
SCHEMA = "doc_id long, text string, source string, lang string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd documents, with extra columns named like those that operators compute."""
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(ODD_ROWS, SCHEMA)
    return docs.withColumns({c: F.lit("x") for c in ("kept", "n", "ids", "fingerprint", "_text", "rate", "row", "quality", "length")})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
