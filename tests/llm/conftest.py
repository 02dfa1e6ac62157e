"""Shared fixtures for the corpus operator tests. All test corpora are small and synthetic."""

import os
from pathlib import Path

import pytest

from pantrylens.sources.tables import create_local_dataframe


@pytest.fixture
def corpus(spark):
    """Return a factory that builds a documents DataFrame from a dict or (doc_id, text) pairs."""

    def create_corpus(texts):
        rows = texts.items() if isinstance(texts, dict) else texts
        return create_local_dataframe(
            spark, rows, "doc_id bigint, text string"
        ).coalesce(3)

    return create_corpus


@pytest.fixture(scope="session")
def vocabulary():
    """Return a function that resolves a public tokenizer's filename under TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder with the tokenizer files", False)
    return lambda filename: str(Path(os.environ["TOKENIZER_DIR"]) / filename)
