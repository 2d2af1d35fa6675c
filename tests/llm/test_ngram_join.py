"""The n-gram join against all pairs compared directly."""

from __future__ import annotations

import random

import pytest

from bourse.llm.ngram_join import link_similar_documents


def grams(text: str | None, size: int) -> set:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    """(doc_id, n_shingles, component_id) by comparing everything."""
    sets = [(i, grams(t, size)) for i, t in rows]
    least = {i: i for i, _ in sets}
    links = [(i, j) for i, a in sets for j, b in sets if i < j and a and b and 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return sorted((i, len(s), least[i]) for i, s in sets)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 80), (1, 60)])
def test_no_link_is_missed(spark, size, percent):
    """Made-up families of texts around the least similarity, all of which
    hold one long passage."""
    pick = random.Random(size)
    words = [f"w{i}" for i in range(2000)]
    passage, texts = pick.choices(words, k=60), []
    for _ in range(12):
        base = pick.choices(words, k=pick.choice([3, 9, 40, 150, 400]))
        for _ in range(pick.choice([1, 5, 25])):
            text = base + passage[: pick.choice([0, 0, 60])]
            for _ in range(pick.randint(0, max(1, len(text) // (13 * size)))):
                text[pick.randrange(len(text))] = pick.choice(words)
            texts.append(" ".join(text[pick.randint(0, len(text) // 30) :]))
    rows = list(zip(pick.sample(range(10_000), len(texts)), texts, strict=True))
    found = link_similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), size, percent)
    wanted = expected(rows, size, percent)
    assert sorted(tuple(r) for r in found.collect()) == wanted
    assert 12 < len({c for *_, c in wanted}) < len(rows)


def test_odd_rows(docs, rows, no_docs):
    found = link_similar_documents(docs, 2, 80).collect()
    assert len(found) == len(rows)
    known = {tuple(r) for r in found if r.doc_id is not None}
    assert sorted(known) == expected([*{i: (i, t) for i, t in rows if i is not None}.values()], 2, 80)
    assert link_similar_documents(no_docs).count() == 0
