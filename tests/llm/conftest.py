"""Tables of documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def table(spark):
    """Makes a documents table from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows."""
    def make(rows):
        return spark.createDataFrame(
            [(r[0], r[1], r[2] if len(r) > 2 else "en", "s", len(r[1] or "")) for r in rows], COLUMNS)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up words in a repeatable order."""
    def make(seed, words=120, alphabet="abcdefghij"):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(alphabet) for _ in range(rng.randint(2, 6))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def odd(table, prose):
    """Null and empty texts, a missing id, repeated rows, and a very long text."""
    long = prose(99, 40_000)
    return table([(1, None), (2, ""), (3, " \n"), (None, prose(5)), (4, prose(5)), (4, prose(5)), (5, long), (6, "é€😀"), (7, "a", None)])
