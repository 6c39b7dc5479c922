import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Make a documents table of (doc_id, text) pairs with a column whose name an operator also returns."""

    def make(texts, first=0):
        data = [(first + i, t, "x", 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(data, "doc_id long, text string, labels string, score int")

    return make
