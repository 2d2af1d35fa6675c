"""Find stretches of a text that repeat with a fixed period.

A run is a stretch of words that equals itself a period later, at least four
periods long, and can't be extended. Take the suffixes of a text from two words
a period apart: both go on alike to the run's end (right-maximal), while the
words to their left differ (left-maximal). So runs are exactly the maximal pairs of
suffixes whose distance is at most a third of their common length.

Suffixes are sorted by prefix doubling, for all texts of a batch at once. The
intervals of suffixes with a common prefix are then joined from the longest
prefix down. Each interval lists its suffixes in text order with the class of
their left word; where two intervals meet, new neighbours of different classes
are maximal pairs. Neighbours suffice: a suffix between the two would give the run
a smaller period.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from bourse.llm.arrow import kind_of, map_columns
from bourse.llm.words import WordHashes, joined

PERIODS, LEAST = 4, 6
#: The shortest common prefix of a maximal pair that is a run.
SHORTEST = min(max(LEAST - q, (PERIODS - 1) * q) for q in range(1, LEAST))


def ranks_of(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def repeated_parts(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which texts hold a run of ``SHORTEST`` words twice; others have no
    runs, so their suffixes need no sorting."""
    if len(words) <= SHORTEST:
        return np.zeros(0, np.int64)
    grams = joined(words[: 1 - SHORTEST], text[: 1 - SHORTEST].astype(np.uint64))
    for i in range(1, SHORTEST):
        grams = joined(grams, words[i : len(words) - SHORTEST + 1 + i])
    order = np.argsort(grams)
    again = order[1:][grams[order[1:]] == grams[order[:-1]]]
    return np.unique(text[again])


def sorted_suffixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of all texts in order, and the length of the prefix that
    each shares with the one before it. No prefix crosses into another text."""
    n, size = len(words), 1
    ranks = [ranks_of(joined(words, text.astype(np.uint64)))]
    while ranks[-1].max() < n - 1:
        last = ranks[-1]
        after = np.zeros(n, np.int64)
        after[: max(0, n - size)] = last[size:] + 1
        ranks.append(ranks_of(last * (n + 1) + after))
        size *= 2
    order = np.empty(n, np.int64)
    order[ranks[-1]] = np.arange(n)
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for k in reversed(range(len(ranks))):
        here = np.flatnonzero((left < n) & (right < n))
        same = here[ranks[k][left[here]] == ranks[k][right[here]]]
        for side in (left, right, common[1:]):
            side[same] += 1 << k
    return order, common


def maximal_pairs(order: np.ndarray, common: np.ndarray, left_class: list[int]) -> Iterator[tuple[int, int, int]]:
    """(start, length, distance) of the maximal pairs that are runs.

    ``common`` is at least ``SHORTEST`` between suffixes of one group; groups
    are joined from the longest common prefix down, the smaller list into the
    larger.
    """
    places = order.tolist()
    first_of, last_of = {}, {}  # by the ends of an interval: its list
    joins = np.flatnonzero(common >= SHORTEST)
    joins = joins[np.argsort(-common[joins], kind="stable")]
    for k, prefix in zip(joins.tolist(), common[joins].tolist(), strict=True):
        low_start, low = last_of.pop(k - 1, None) or (k - 1, [places[k - 1]])
        high_end, high = first_of.pop(k, None) or (k, [places[k]])
        small, large = (low, high) if len(low) < len(high) else (high, low)
        for place in small:
            at = bisect(large, place)
            for other in large[max(0, at - 1) : at + 1]:
                distance = abs(place - other)
                if prefix >= (PERIODS - 1) * distance and prefix + distance >= LEAST and left_class[place] != left_class[other]:
                    yield min(place, other), prefix + distance, distance
        if len(small) < 8:
            for place in small:
                insort(large, place)
        else:
            large += small
            large.sort()
        first_of[low_start] = high_end, large
        last_of[high_end] = low_start, large


def runs_of(words: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as (start, length, period), in that order."""
    found: list[dict] = [{} for _ in words]
    text = np.repeat(np.arange(len(words)), [len(w) for w in words])
    some = repeated_parts(np.concatenate([*words, np.zeros(0, np.uint64)]), text)
    if len(some):
        sizes = np.array([len(words[t]) for t in some])
        starts = np.cumsum(sizes) - sizes
        every, of = np.concatenate([words[t] for t in some]), np.repeat(np.arange(len(some)), sizes)
        order, common = sorted_suffixes(every, of)
        left = np.concatenate([[-1], ranks_of(every)[:-1]])
        left[starts] = -1
        for start, length, period in maximal_pairs(order, common, left.tolist()):
            t = int(of[start])
            key = start - int(starts[t]), length
            mine = found[some[t]]
            mine[key] = min(period, mine.get(key, period))  # multiples of a period span the same stretch
    return [sorted((*key, period) for key, period in each.items()) for each in found]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every run of repeating words, and the text with one period of each left.

    A run has a smallest period q (words q apart are equal), is at least 4 q
    and 6 words long, and no neighbouring word extends it. Returns a row for
    each row of ``docs``: doc_id, runs (start and length in words, period; by
    start, then period) and collapsed (the words outside all runs or in a run's first
    period, joined by one blank). Words are split at ASCII white space. A null
    or empty text has no runs and collapses to an empty one; an empty table
    gives no rows.
    """
    hashes = WordHashes()

    def find(doc_ids: list, texts: list) -> Iterator[tuple]:
        split = [(t or "").encode().split() for t in texts]
        for doc_id, words, runs in zip(doc_ids, split, runs_of([hashes.of(w) for w in split]), strict=True):
            if runs:
                edges = np.zeros(len(words) + 1, np.int64)
                for start, length, period in runs:
                    edges[start + period] += 1
                    edges[start + length] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            yield doc_id, [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], b" ".join(words).decode()

    schema = f"doc_id {kind_of(docs, 'doc_id')}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_columns(docs, ["doc_id", "text"], schema, find)
