from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Invented documents with nulls, blank texts, a repeated row and an extra column of a name that operators use too."""

    def make(texts: dict | list) -> object:
        rows = list(texts.items()) if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, "en", "src", "x") for i, t in rows], "doc_id bigint, text string, lang string, source string, repeats string").repartition(5)

    return make


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (4, "same row"), (4, "same row"), (5, "long " * 30_000)]
