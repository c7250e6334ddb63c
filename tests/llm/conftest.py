import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, score double, f long, kept string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Makes a documents table, with further columns whose names the operators use themselves."""

    def make(texts, sources=None):
        rows = [(i, t, "en", (sources or [None] * len(texts))[i], len(t or ""), 1, 2.0, 3, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS).repartition(3)

    return make


@pytest.fixture(scope="session")
def prose():
    """Invented prose for the tests, always the same."""
    pick = random.Random(5)
    words = ["".join(pick.choices("aeiou", k=1) + pick.choices("bdklmnrst", k=2)) * pick.randint(1, 2) for _ in range(300)]

    def make(count, seed=0):
        draw = random.Random(seed)
        return " ".join(draw.choice(words) + (".\n" if draw.random() < 0.1 else "") for _ in range(count))

    return make


#: Texts that every operator must take.
ODD = [None, "", " \n\t", "é", "MIT", "x" * 5000, "a b", "a b"]


@pytest.fixture(scope="session")
def odd():
    return ODD
