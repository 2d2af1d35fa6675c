"""Small made-up documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, ranges string, n long"


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages and odd texts."""
    pick = random.Random(7)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 7))) for _ in range(300)]
    fresh = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage, longer = fresh(70), fresh(180)
    texts: list[str | None] = [fresh(pick.randint(1, 250)) for _ in range(40)]
    texts += [f"{fresh(30)} {passage} {fresh(20)}" for _ in range(6)]
    texts += [f"{fresh(5)}\n{longer}\n{longer[:-3]} {fresh(9)}" for _ in range(3)]
    for _ in range(12):  # near copies
        words = longer.split()
        for _ in range(pick.randint(0, 12)):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        texts.append(" ".join(words))
    return [*texts, None, "", " \n\t ", "one", "Two words", "the same " * 150, "x" * 900, texts[3], texts[3], passage, "Ünï " * 3]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def rows(texts) -> list[tuple]:
    """(doc_id, text), with a null and a repeated row."""
    order = random.Random(1).sample(range(len(texts)), len(texts))
    made = list(zip(order, texts, strict=True))
    return [*made, made[45], (None, texts[41]), (None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with extra columns whose names clash with internal ones."""
    return spark.createDataFrame([(i, t, "en", f"host{(i or 0) % 3}", 0, 1, "x", None) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
