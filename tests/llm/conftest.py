import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text) pairs; the other columns are named like some the operators make."""
    def build(rows):
        return spark.createDataFrame([(i, t, "x", "y", len(t or "")) for i, t in rows],
                                     "doc_id long, text string, line_no string, signature string, n_chars long")
    return build
