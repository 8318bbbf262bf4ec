"""Shared helper: documents built by a test, in the columns of the `documents` table."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    def build(texts, lang="en", source="a"):
        rows = [(i, text, lang, source, len(text or "")) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS).repartition(3)

    return build
