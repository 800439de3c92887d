"""Small tables of odd rows for the corpus operators.  All texts are made up for the tests."""

from __future__ import annotations

import pytest

ODD_TEXTS = [None, "", "  \n\t ", "x", "12 34 !!", "same words here again", "same words here again", "é" * 40, "a b " * 30_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, repeats, one very long text, a null id, and columns whose names
    operators add themselves."""
    rows = [(i, t, "en", "old", 0.5, "old", True) for i, t in enumerate(ODD_TEXTS)]
    rows.append((None, "a row without an id", None, None, None, None, None))
    return spark.createDataFrame(
        rows,
        "doc_id long, text string, lang string, lang_pred string, toxicity double, secrets string, kept boolean",
    )


@pytest.fixture(scope="session")
def empty_docs(odd_docs):
    return odd_docs.limit(0)
