"""Fixtures for the datasets that every corpus query is tested against."""

from __future__ import annotations

import pytest

from tests.llm.corpora import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus of edge-case documents with null, duplicate and conflicting labels."""
    labels = [
        (None, 1, 1),
        (1, 1, 0),
        (4, None, None),
        (8, 0, 0),
        (9, 0, 0),
        (9, 0, 0),
        (99, 1, 1),
    ]
    labels += [(doc_id, 1, 0) for doc_id in (7, 10, 11, -5)] + [
        (6, 0, 1),
        (6, 1, 0),
        (5, 7, -1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), make_edge_case_documents(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
