"""Cut documents into sequences of power-of-two length.

A document's token count is written in binary: after as many full-length
pieces as fit, each set bit of the rest gives one piece of that length. Every
piece is a training sequence of its own, so no sequence crosses documents and
none needs padding; batches are formed from sequences of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.arrow import kind_of, map_columns
from bourse.llm.tokens import word_tokenizer


def binary_pieces(n: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens, longest first."""
    start = 0
    while start < n:
        length = min(longest, 1 << ((n - start).bit_length() - 1))
        yield start, length
        start += length


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per training sequence of every document.

    Columns: doc_id, start (the document's ids before the sequence), length,
    ids (little-endian unsigned 32-bit), doc_tokens (with ``end_id``, which
    ends each document), sequence_id (unique) and offset (0: a sequence holds
    one piece). ``longest`` is a power of two. A null or empty text is the end
    id alone; rows with a null or repeated doc_id are packed like any other.
    An empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = end_id.to_bytes(4, "little")

    def pack(doc_ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, ids in zip(doc_ids, word_tokenizer(tokenizer_path).encode(texts), strict=True):
            ids += end
            n = len(ids) // 4
            for start, length in binary_pieces(n, longest):
                yield doc_id, start, length, ids[4 * start : 4 * (start + length)], n

    schema = f"doc_id {kind_of(docs, 'doc_id')}, start long, length long, ids binary, doc_tokens long"
    return map_columns(docs, ["doc_id", "text"], schema, pack).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to one folder per length, each a source of batches of
    equal shape."""
    sequences.write.partitionBy("length").parquet(path)
