import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_path():
    from regiscope.llm.bpe import default_vocabulary

    return default_vocabulary()


@pytest.fixture()
def table(spark):
    """Build a DataFrame from rows and a schema string."""

    def build(rows, schema):
        return spark.createDataFrame(rows, schema)

    return build


@pytest.fixture(scope="session")
def small_documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
