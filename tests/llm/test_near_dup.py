"""Near-duplicate groups against all pairs compared directly."""

from __future__ import annotations

import numpy as np

from bourse.llm.graph import components
from bourse.llm.near_dup import group_near_duplicates, keep_first_of_groups, parity


def word_runs(text: str | None, size: int) -> set:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected_groups(rows: list[tuple], size: int) -> dict:
    sets = [(i, word_runs(t, size)) for i, t in rows if i is not None]
    least = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    return least


def test_groups(docs, rows):
    for size in (2, 5):
        found = [r for r in group_near_duplicates(docs, size).collect() if r.doc_id is not None]
        expected = expected_groups(rows, size)
        assert {r.doc_id: r.component_id for r in found} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
        assert len(found) == len([i for i, _ in rows if i is not None])
        sizes = {i: len(word_runs(t, size)) for i, t in rows}
        assert all(r.n_shingles == sizes[r.doc_id] for r in found)


def test_first_of_groups_stays(docs, rows):
    kept = keep_first_of_groups(docs, 2)
    groups = expected_groups(rows, 2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(groups.values()))


def test_no_documents(no_docs):
    assert group_near_duplicates(no_docs).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(20, 60)]}}


def test_parity_never_overstates_a_difference():
    pick = np.random.default_rng(5)
    for n in (1, 40, 900, 20_000):
        every = np.unique(pick.integers(0, 1 << 63, 2 * n, np.uint64))
        left, right = every[: len(every) * 3 // 4], every[len(every) // 5 :]
        unlike = int(np.bitwise_count(parity(left) ^ parity(right)).sum())
        assert 0 < unlike <= len(np.setxor1d(left, right))
