"""Remove passages that an earlier document already has.

Each document is parsed relative to all documents before it: factors are
stretches that stand in one of these too. The index over the earlier documents
holds the anchors of their windows; a run of windows that one of them has as a
whole is the inside of a factor, and the windows at a factor's ends are
compared one by one. Factors of at least a window's length are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from bourse.llm.arrow import kind_of, map_columns
from bourse.llm.repeats import covered, keyed, repeated_windows, with_ranges
from bourse.llm.words import WordHashes


def remove_repeated_passages(docs: DataFrame, length: int = 50, gram: int = 8) -> DataFrame:
    """Each document without the words that lie in any passage of ``length``
    words that a document with a smaller doc_id has too.

    Passages are judged on the texts as given. Returns doc_id, n_words,
    n_removed and kept (the other words, joined by one blank). A null text has
    no words. Rows of one doc_id do not affect each other; a row with a null
    doc_id has no earlier documents and is earlier than none.
    """
    docs_keyed, hashes = keyed(docs), WordHashes()
    numbered = docs_keyed.where("doc_id is not null")
    ranges = repeated_windows(numbered, lambda t: hashes.of((t or "").encode().split()), length, gram, True)

    def cut(doc_ids: list, texts: list, all_ranges: list) -> Iterator[tuple]:
        for doc_id, text, found in zip(doc_ids, texts, all_ranges, strict=True):
            words = (text or "").encode().split()
            gone = covered(len(words), length, found)
            kept = [words[i] for i in np.flatnonzero(~gone)] if found else words
            yield doc_id, len(words), int(gone.sum()), b" ".join(kept).decode()

    schema = f"doc_id {kind_of(docs, 'doc_id')}, n_words long, n_removed long, kept string"
    return map_columns(with_ranges(docs_keyed, ranges, "left"), ["doc_id", "text", "ranges"], schema, cut)
