"""Fixtures for the corpus operator tests."""

import os

import pytest

from candlewick.llm.queries import load_bpe


@pytest.fixture(scope="session")
def bpe():
    """The production BPE tokenizer, loaded from ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabulary files")
    return load_bpe()
