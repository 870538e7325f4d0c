"""Fixtures for the scratch directory and sample corpus."""

import pyarrow.parquet as pq
import pytest

from crawlgauge.sources.scratch import Scratch


@pytest.fixture
def scratch(spark):
    return Scratch(spark)


@pytest.fixture(scope="session")
def corpus(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def texts(corpus):
    """Return the text of every sample document, keyed by `doc_id`."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }
