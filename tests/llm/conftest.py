import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, table


@pytest.fixture(params=["odd", "empty"])
def awkward_rows(request) -> list[tuple]:
    return EDGE_CASE_ROWS if request.param == "odd" else []


@pytest.fixture
def awkward_docs(spark, awkward_rows):
    return table(spark, awkward_rows)


@pytest.fixture(scope="session")
def corpus_folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(spark, corpus_folder) -> list[tuple]:
    documents = spark.read.parquet(f"{corpus_folder}/documents.parquet")
    return sorted(map(tuple, documents.select("doc_id", "text").collect()))
