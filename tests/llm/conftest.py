"""Shared DataFrame and tokenizer fixtures for the corpus tests."""

import pytest

from tests.llm import corpora
from touchline.sources.tables import read_table


@pytest.fixture(scope="session")
def odd_documents(spark):
    return corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, corpora.edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return corpora.make_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that maps a full text to token IDs using ``tokenizers``."""
    tokenizer = corpora.load_reference_tokenizer()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
