"""Runs of repeating words against a search of all periods."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from bourse.llm.periodic import collapse_runs, runs_of
from bourse.llm.words import WordHashes


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that equals itself q later, if q is its least period."""
    n, spans = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            if length >= max(6, 4 * q):
                spans.setdefault((i, length), q)
            i = max(end, i) + 1
    return sorted((*key, q) for key, q in spans.items())


def found(texts: list[list[str]]) -> list:
    hashes = WordHashes()
    return runs_of([hashes.of([w.encode() for w in t]) for t in texts])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", max_size=60), max_size=4))
def test_runs_of_two_words(texts):
    assert found([list(t) for t in texts]) == [plain_runs(t) for t in texts]


def test_runs_within_runs():
    pick = random.Random(5)
    for _ in range(60):
        words: list[str] = []
        while len(words) < 400:
            piece = words[-pick.randint(1, 30) :] if pick.random() < 0.5 else [pick.choice("abcdef") for _ in range(pick.randint(1, 9))]
            words += piece * pick.choice([1, 1, 2, 4, 5, 9])
        assert found([words, words[3:], []]) == [plain_runs(words), plain_runs(words[3:]), []]


def test_a_very_long_text():
    assert found([["a"] * 150_000, ["b", "c"] * 40_000]) == [[(0, 150_000, 1)], [(0, 80_000, 2)]]


def test_documents(docs, rows, no_docs):
    def collapsed(text: str | None) -> str:
        words = (text or "").encode().split()
        gone = {i for start, length, q in plain_runs(words) for i in range(start + q, start + length)}
        return b" ".join(w for i, w in enumerate(words) if i not in gone).decode()

    made = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    expected = [(i, plain_runs((t or "").encode().split()), collapsed(t)) for i, t in rows]
    assert sorted(map(str, made)) == sorted(map(str, expected))
    assert any(runs for _, runs, _ in made)
    assert collapse_runs(no_docs).count() == 0
