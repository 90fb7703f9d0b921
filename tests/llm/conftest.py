import random

import pytest

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("re", "sa", "no") for c in ("n", "st", "m")]


@pytest.fixture
def prose():
    """Made-up texts of so many random words."""
    rng = random.Random(5)
    return lambda n: " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture
def docs_of(spark):
    """A documents table from (doc_id, text) pairs, with a column that no job expects."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", "s", 7) for i, t in rows], "doc_id long, text string, lang string, source string, token int"
        )

    return make
