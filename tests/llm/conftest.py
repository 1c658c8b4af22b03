"""Fixtures for the tokenizer under test and the reference from the `tokenizers` library."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from parcelscope.llm.corpus import TOKENIZER_FILE, load_tokenizer

pytest.register_assert_rewrite("tests.llm.support")


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE))
