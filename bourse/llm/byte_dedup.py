"""Remove long byte strings that occur more than once in a corpus.

The ranks of a suffix array by prefix doubling: stretches twice as long are
ranked by pairs of ranks at growing offsets, and a position leaves as soon as
its rank is its own or the threshold is reached. Ranks are 64-bit names, which
each task makes on its own; Spark brings together and sorts positions by rank
at the anchors of windows first, and at single positions only where that
leaves a doubt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from bourse.llm.arrow import kind_of, map_columns
from bourse.llm.repeats import covered, keyed, repeated_windows, with_ranges

BYTE_NAMES = np.random.default_rng(400).integers(0, 1 << 63, 256, np.int64).view(np.uint64)


def remove_repeated_bytes(docs: DataFrame, length: int = 400, gram: int = 64) -> DataFrame:
    """Each document without the bytes that lie in any string of ``length``
    bytes that also starts elsewhere, in this document or another.

    Texts are UTF-8 and strings never cross documents. All copies go, the
    first included, and strings are judged on the texts as given. Returns
    doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept (binary,
    for a cut may fall within a character). A null text is empty; rows with a
    null or repeated doc_id are documents like any other.
    """
    docs_keyed = keyed(docs)
    ranges = repeated_windows(docs_keyed, lambda t: BYTE_NAMES[np.frombuffer((t or "").encode(), np.uint8)], length, gram, False)

    def cut(doc_ids: list, texts: list, all_ranges: list) -> Iterator[tuple]:
        for doc_id, text, found in zip(doc_ids, texts, all_ranges, strict=True):
            data = np.frombuffer((text or "").encode(), np.uint8)
            gone = covered(len(data), length, found)
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            yield doc_id, len(data), int(gone.sum()), spans, data[~gone].tobytes()

    schema = f"doc_id {kind_of(docs, 'doc_id')}, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_columns(with_ranges(docs_keyed, ranges, "left"), ["doc_id", "text", "ranges"], schema, cut)
