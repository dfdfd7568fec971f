from __future__ import annotations

import pytest

from siteledger.llm.corpus import read_corpus
from tests.llm.building import documents, write_corpus


@pytest.fixture(scope="session")
def corpus_of(tmp_path_factory):
    """Factory that writes a new corpus directory and returns its path. Omitted tables are empty."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def docs_of(spark, corpus_of):
    """Factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: read_corpus(
        spark, corpus_of(documents=documents(texts))
    ).documents
