"""Shared corpus fixtures."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ITEMS,
    EDGE_CASE_LABELS,
    write_corpus,
)


@pytest.fixture(scope="session")
def generated(data_folder) -> str:
    """A corpus of 1,000 documents with duplicates, low-quality text, leaks and labels."""
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """An edge-case corpus with nulls in every column, blank and very long texts, and duplicate IDs and rows."""
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=EDGE_CASE_DOCUMENTS,
        benchmark=EDGE_CASE_ITEMS,
        labels=EDGE_CASE_LABELS,
    )


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory) -> str:
    """A corpus of empty tables."""
    return write_corpus(tmp_path_factory.mktemp("no_rows"))


@pytest.fixture(params=["generated", "odd", "no_rows"])
def corpus(request) -> str:
    """Parametrize over all corpora."""
    return request.getfixturevalue(request.param)
