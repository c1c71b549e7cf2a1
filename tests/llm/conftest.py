"""Corpus fixtures that every operator must handle."""

import pytest

from tests.llm import samples
from tests.support.tables import read_records


@pytest.fixture(scope="session")
def odd_docs(spark):
    return samples.with_conflicting_columns(
        samples.documents(spark, samples.edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return samples.documents(spark, [])


@pytest.fixture(scope="session")
def given_texts(given):
    return {row.doc_id: row.text for row in read_records(given, "documents")}
