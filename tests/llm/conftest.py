"""Small documents that the tests of the text operators share."""

from __future__ import annotations

import pytest
from made_texts import words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, row int, start int, p double"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, repeated rows, and columns named like the operators' own."""
    long = " ".join(words(1, 30_000))
    texts = [(1, "a b  c\n", "en", "x"), (2, None, None, None), (3, "", "en", "x"), (4, long, "de", "y"), (5, "!!! 12", "en", None),
             (6, "same text of more than five words", "en", "x"), (7, "same text of more than five words", "en", "y"),
             (8, "名古屋 🙂 Łódź", "de", "z"), (8, "名古屋 🙂 Łódź", "de", "z"), (None, "no id here at all, none", "en", "x")]
    return spark.createDataFrame([(i, t, lang, s, None, "clash", 1, 2, 0.5) for i, t, lang, s in texts], COLUMNS)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
