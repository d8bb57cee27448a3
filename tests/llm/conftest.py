"""Fixtures for the training data operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from forecourt.llm.tokenizer import DEFAULT_FILE, TokenizerFile


@pytest.fixture(scope="session")
def corpus_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tokenizer(spark) -> TokenizerFile:
    return TokenizerFile.load(spark)


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes text to token IDs using the `tokenizers` library directly."""
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
