"""Small corpora that the tests build."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(spark):
    """A ``documents`` table from (doc_id, text) pairs."""
    def build(pairs, schema=DOCS):
        return spark.createDataFrame([(i, t, "en", "test", len(t or "")) for i, t in pairs], schema)
    return build
