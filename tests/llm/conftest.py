"""Fixtures for the sample corpus."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_folder):
    """Return ``(doc_id, text)`` for each sample document."""
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
