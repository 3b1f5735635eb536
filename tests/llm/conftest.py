"""Small documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A DataFrame of documents from (doc_id, text) rows, with a column that clashes with names in use inside."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", None) for i, t in rows], DOCS).selectExpr("*", "1 as row_file")

    return make


@pytest.fixture
def rng():
    return random.Random(11)
