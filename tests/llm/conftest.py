import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs or full rows."""

    def build(rows):
        filled = [(r + ("en", "s", len(r[1] or "")))[:5] if len(r) == 2 else r for r in rows]
        return spark.createDataFrame(filled, "doc_id long, text string, lang string, source string, n_chars long")

    return build
