"""DataFrame fixtures shared by the LLM operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
