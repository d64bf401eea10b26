from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table from texts, with ids from 0 and made-up sources."""

    def make(texts, sources=None):
        rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def words():
    """A function for made-up prose: ``n`` words drawn with a seed."""
    import random

    def prose(n, seed, size=400):
        draw = random.Random(seed)
        known = ["".join(random.Random(i).choices("abcdefghilmnorstu", k=2 + i % 7)) for i in range(size)]
        return " ".join(draw.choices(known, k=n))

    return prose
