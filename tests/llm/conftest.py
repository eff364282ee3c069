"""Tests here use the session fixture of the folder above and rows they build themselves."""

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) or longer rows, over several partitions."""

    def build(rows, parts=3):
        full = [tuple(r) + (None,) * (5 - len(r)) for r in rows]
        return spark.createDataFrame(full, DOC_SCHEMA).repartition(parts)

    return build
