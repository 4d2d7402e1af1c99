import pytest

ODD_TEXTS = [None, "", " ", "\n\n", "one", "Same text here.", "Same text here.", "word " * 30_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, long and repeated texts, nulls in every column, and columns named like an operator's own."""
    rows = [(i if i != 3 else None, text, "a" if i % 2 else None, i, 7) for i, text in enumerate(ODD_TEXTS)]
    rows.append(rows[-2])
    schema = "doc_id long, text string, source string, mix long, secrets int"
    return spark.createDataFrame(rows, schema).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
