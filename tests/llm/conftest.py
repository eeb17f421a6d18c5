"""Small document tables that the tests build."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts, or from (doc_id, text) pairs."""
    def build(texts):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in pairs], DOCUMENTS).repartition(3)
    return build
