import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table with columns that clash with names used inside the operators."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, "x", 1, 2.0) for i, t in rows], "doc_id bigint, text string, fingerprint string, run int, position double"
        )

    return build
