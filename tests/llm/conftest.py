"""Fixtures for small test corpora. All text, including personal data and insults, is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import make_edge_case_documents, create_documents_df


@pytest.fixture(scope="session")
def awkward_rows() -> list[tuple]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, awkward_rows: list[tuple]) -> DataFrame:
    return create_documents_df(spark, awkward_rows)


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])
