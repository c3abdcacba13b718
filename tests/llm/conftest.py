import pytest

from tests.llm.samples import SCHEMA, rows


@pytest.fixture(scope="session")
def texts():
    return {r[0]: r[1] for r in rows()}


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated(docs):
    """Every row twice."""
    return docs.union(docs)
