"""Removal of repeated strings and passages against direct comparison."""

from __future__ import annotations

from collections import Counter

from bourse.llm.byte_dedup import remove_repeated_bytes
from bourse.llm.passage_dedup import remove_repeated_passages


def flags(length: int, starts: list[int], window: int) -> list[bool]:
    gone = [False] * length
    for s in starts:
        gone[s : s + window] = [True] * window
    return gone


def expected_bytes(rows: list[tuple], window: int) -> Counter:
    datas = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[p : p + window] for _, d in datas for p in range(len(d) - window + 1))
    out = Counter()
    for i, d in datas:
        gone = flags(len(d), [p for p in range(len(d) - window + 1) if seen[d[p : p + window]] > 1], window)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i, len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)] += 1
    return out


def expected_passages(rows: list[tuple], window: int) -> Counter:
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first: dict = {}
    for i, w in words:
        for p in range(len(w) - window + 1 if i is not None else 0):
            first[tuple(w[p : p + window])] = min(i, first.get(tuple(w[p : p + window]), i))
    out = Counter()
    for i, w in words:
        gone = flags(len(w), [p for p in range(len(w) - window + 1) if i is not None and first[tuple(w[p : p + window])] < i], window)
        out[i, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone, strict=True) if not g).decode()] += 1
    return out


def test_repeated_bytes(docs, rows):
    for window, gram in ((400, 64), (60, 16)):
        found = Counter((*r[:4], bytes(r[4])) for r in remove_repeated_bytes(docs, window, gram).collect())
        assert found == expected_bytes(rows, window)
        assert any(k[2] for k in found)


def test_repeated_passages(docs, rows):
    for window, gram in ((50, 8), (7, 2)):
        found = Counter(map(tuple, remove_repeated_passages(docs, window, gram).collect()))
        assert found == expected_passages(rows, window)
        assert any(k[2] for k in found)


def test_no_documents(no_docs):
    assert remove_repeated_bytes(no_docs).count() == 0
    assert remove_repeated_passages(no_docs).count() == 0
