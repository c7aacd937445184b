"""Fixtures for the text operators: a maker of small document tables."""

from __future__ import annotations

import os

import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) rows, with columns of names that operators use inside."""

    def make(rows):
        full = [(doc_id, text, "en", "web", 7, "x") for doc_id, text in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, line_id int, fingerprint string"
        )

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
