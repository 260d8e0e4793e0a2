"""Vocabulary fixtures and edge-case documents that every text operator must handle."""

import os

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marquee.llm.vocabulary import Vocabulary, load_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that maps text to token IDs using the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
