"""Shared corpus fixture for the job tests."""

from __future__ import annotations

import pytest

from tests.llm.corpora import SCHEMAS, make_edge_case_documents, read_rows, write_corpus


@pytest.fixture(scope="session")
def corpus(tmp_path_factory: pytest.TempPathFactory, small_archive: str) -> str:
    """Write the smallest sample tables plus edge-case documents, and return the directory path."""
    tables = {name: read_rows(small_archive, name) for name in SCHEMAS}
    tables["documents"] += make_edge_case_documents()
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
