import pytest

from tracelens.session import ship_package


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts; extra columns bear names that the operators use."""
    def build(texts, ids=None, sources=None, langs=None):
        n = len(texts)
        rows = list(zip(ids or range(n), texts, langs or ["en"] * n, sources or ["web"] * n, [0] * n, ["x"] * n, ["y"] * n))
        return spark.createDataFrame(rows, DOCUMENTS + ", id string, size string").repartition(3)
    return build
