"""Shared document fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from matchform.workspace import materialize
from tests.llm.corpora import make_edge_case_rows, table


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(
        table(spark, make_edge_case_rows(), clashing=True), "odd-documents"
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def sample_docs(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_rows(sample_docs):
    return [(doc["doc_id"], doc["text"]) for doc in sample_docs]


@pytest.fixture(scope="session")
def sample_labels(data_dir):
    return {
        label["doc_id"]: label
        for label in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
