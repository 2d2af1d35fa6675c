"""Find passages of benchmark items in documents.

The passages, runs of ten words, are searched for all at once by their
blocks: a table over the blocks of the passages' first bytes says how far the
search may move on when it meets a block, the block at a passage's end selects
the passages to compare, and a direct comparison confirms. Most positions of
a text are never looked at.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.arrow import kind_of, map_columns

# Words are runs of ASCII letters and digits and of all other non-ASCII
# characters, with A-Z in lower case.
WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, in UTF-8; none for null."""
    return (text or "").encode().translate(WORD_BYTES).split()


class PassageIndex:
    """Shift and bucket tables over word passages.

    Passages of similar length share a table, since a table's shifts are
    bounded by its shortest passage.
    """

    def __init__(self, passages: dict[bytes, list[str]]):
        self.items = passages
        self.tables = []
        by_size = defaultdict(list)
        for passage in passages:
            by_size[len(passage).bit_length()].append(passage)
        for some in by_size.values():
            shortest = min(map(len, some))
            block = min(shortest, 8)
            shifts: dict[bytes, int] = {}
            buckets = defaultdict(list)
            for passage in some:
                for end in range(block, shortest + 1):
                    key = passage[end - block : end]
                    shifts[key] = min(shifts.get(key, shortest), shortest - end)
                buckets[passage[shortest - block : shortest]].append(passage)
            self.tables.append((shortest, block, shifts, dict(buckets)))

    def occurrences(self, data: bytes) -> Iterator[tuple[int, bytes]]:
        """(first byte, passage) of every occurrence in spaced words."""
        for shortest, block, shifts, buckets in self.tables:
            far, end, shift_of = shortest - block + 1, shortest, shifts.get
            while end <= len(data):
                key = data[end - block : end]
                if shift := shift_of(key, far):
                    end += shift
                    continue
                start = end - shortest
                for passage in buckets[key]:
                    if data.startswith(passage, start):
                        yield start, passage
                end += 1


def passage_indexes(items: DataFrame, window: int, most_bytes: int = 16 << 20) -> Iterator[Broadcast]:
    """Indexes over all items, one at least, each of items with passages of
    about ``most_bytes`` together; neither the driver nor a task's index grows
    beyond that."""
    share = items.sparkSession.sparkContext.broadcast
    held, size = defaultdict(set), 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            held[b" " + b" ".join(words[i : i + window]) + b" "].add(item_id)
        size += window * len(text)
        if size > most_bytes:
            yield share(PassageIndex({k: [i for i in v if i is not None] for k, v in held.items()}))
            held, size = defaultdict(set), 0
    yield share(PassageIndex({k: [i for i in v if i is not None] for k, v in held.items()}))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document benchmark items cover: doc_id, n_words, n_hit
    (words inside an occurrence of any ``window`` consecutive words of an
    item) and items (the ids of those items as strings, sorted).

    An item of fewer words counts as one passage; one without words, or null,
    as none; an item with a null id covers words but is not listed. Items may
    come in any number: each part of bounded size is searched for in its own
    pass, and what the passes find in equal rows is merged. Rows with a null
    or repeated doc_id are searched like any other, and a null text has no
    words.
    """
    schema = f"doc_id {kind_of(docs, 'doc_id')}, digest binary, n_words long, spans array<struct<first: long, end: long>>, items array<string>"

    def search_for(index: Broadcast) -> DataFrame:
        def search(doc_ids: list, texts: list) -> Iterator[tuple]:
            for doc_id, text in zip(doc_ids, texts, strict=True):
                words, spans, hit = words_of(text), [], set()
                data = b" " + b" ".join(words) + b" "
                for start, passage in index.value.occurrences(data):
                    first = data.count(b" ", 0, start)
                    spans.append({"first": first, "end": first + passage.count(b" ") - 1})
                    hit.update(index.value.items[passage])
                yield doc_id, xxhash.xxh3_128_digest(data), len(words), spans, sorted(hit)

        return map_columns(docs, ["doc_id", "text"], schema, search)

    passes = [search_for(index) for index in passage_indexes(items, window)]
    return (
        reduce(DataFrame.union, passes)
        .groupBy("doc_id", "digest", "n_words")
        .agg(
            (F.count("*") / len(passes)).cast("int").alias("copies"),
            F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("doc_id", "n_words", covered("spans").alias("n_hit"), "items", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("col")
    )


def covered(spans: str) -> Column:
    """The words that sorted ranges cover together."""
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(
        spans,
        nothing,
        lambda at, s: F.struct(
            (at["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["first"], at["reach"]))).alias("n"),
            F.greatest(at["reach"], s["end"]).alias("reach"),
        ),
        lambda at: at["n"],
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no passage of any item, with all columns."""

    def clean(index: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def free(texts: pd.Series) -> pd.Series:
            spaced = texts.map(lambda t: b" " + b" ".join(words_of(t)) + b" ")
            return spaced.map(lambda data: next(index.value.occurrences(data), None) is None).astype(bool)

        return free("text")

    return reduce(lambda left, index: left.where(clean(index)), passage_indexes(items, window), docs)
