import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, key long, set_id long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with extra columns whose names the operators also use inside."""

    def build(texts, first_id=0):
        rows = [(first_id + i, t, "en", "made", len(t or ""), "w", 1, 2) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build
