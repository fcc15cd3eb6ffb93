"""Small document tables with odd rows, built for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, empty and null texts, ties; n_words clashes with a result."""
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(1, 150)) + ".\n" for _ in range(60)]
    passage = sentence(rng, 30)
    texts += [texts[3], texts[3], texts[5].replace("a", "A"), texts[7].rsplit(" ", 2)[0]]
    texts += [f"{sentence(rng, 20)} {passage}  {sentence(rng, 9)}" for _ in range(4)]
    texts += [None, "", " \n\t ", "one", "one", "a b c", "The MIT-License, the GNU General Public License v3.", "é \x1c ☃"]
    return [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "x")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
