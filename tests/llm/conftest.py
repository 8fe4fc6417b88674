"""Fixtures for the corpus operators."""

import os

import pytest
from tokenizers import Tokenizer

from chainring.llm.bpe import DEFAULT_TOKENIZER


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 3})


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    """The default tokenizer, loaded with the ``tokenizers`` library."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
