"""Fixtures for tokenizer vocabularies and sample documents."""

import os
from pathlib import Path

import pytest

from tests.support import read_table_rows


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    """Return the directory containing the public tokenizer files."""
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    """Read the generated documents without Spark."""
    return read_table_rows(sample_dir, "documents")
