"""Token ids in binary shards with Elias-Fano document boundaries.

A shard is one concatenated array of ids and the ends of its documents in it.
The ends rise, so each is split into low bits, stored as they are, and high
bits, stored in unary in one bit vector: about two bits a document more than
the low bits, in place of a table of 64-bit offsets. A select structure (the
place of every 256th document's bit) finds any document's offset by reading a
few bytes.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.arrow import kind_of, map_columns, slices
from bourse.llm.tokens import word_tokenizer

EVERY = 256


class EliasFano:
    """A rising sequence of whole numbers, 0 or more, in compressed form."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, marks: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.marks = count, low_bits, low, high, marks

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, most = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (most // max(1, n)).bit_length() - 1)
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        unary[places] = 1
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        pack = lambda b: np.packbits(b.astype(np.uint8).ravel(), bitorder="little")
        return cls(n, low_bits, pack(bits), pack(unary), places[::EVERY].astype(np.uint64))

    def select(self, i: int) -> int:
        """The i-th value, read from the bytes around it."""
        at = int(self.marks[i // EVERY])
        byte, left = at // 8, i % EVERY + int(self.high[at // 8] & ((1 << at % 8) - 1)).bit_count()
        while (ones := int(self.high[byte]).bit_count()) <= left:
            left -= ones
            byte += 1
        place = 8 * byte + int(np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[left])
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8], bitorder="little")[first % 8 :]
        return (place - i << self.low_bits) + sum(int(b) << k for k, b in enumerate(bits[: self.low_bits]))

    def values(self) -> np.ndarray:
        """All values at once."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, -1)
        low = bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (places - np.arange(self.count) << self.low_bits) + low


def shard_bytes(doc_ids: pa.Array, texts_ids: list[bytes], wide: bool) -> bytes:
    """A shard: its document keys, boundaries and ids as named NumPy arrays."""
    ends = EliasFano.of(np.cumsum([len(x) // 4 for x in texts_ids]))
    ids = np.frombuffer(b"".join(texts_ids), "<u4")
    with pa.ipc.new_stream(keys := pa.BufferOutputStream(), pa.schema([("doc_id", doc_ids.type)])) as out:
        out.write_batch(pa.record_batch([doc_ids], ["doc_id"]))
    np.savez(
        file := io.BytesIO(),
        keys=np.frombuffer(keys.getvalue(), np.uint8),
        shape=np.array([ends.count, ends.low_bits]),
        low=ends.low,
        high=ends.high,
        marks=ends.marks,
        ids=ids if wide else ids.astype("<u2"),
    )
    return file.getvalue()


def read_shard(file: bytes) -> tuple[pa.Array, EliasFano, np.ndarray]:
    """Document keys, boundaries and ids of a shard."""
    held = np.load(io.BytesIO(file))
    keys = pa.ipc.open_stream(held["keys"].tobytes()).read_all().column("doc_id").combine_chunks()
    return keys, EliasFano(*map(int, held["shape"]), held["low"], held["high"], held["marks"]), held["ids"]


def write_shards(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, shard_ids: int = 4_000_000
) -> DataFrame:
    """Encode every document, ended by ``end_id``, into shards under ``path``.

    Shards hold about ``shard_ids`` ids each and follow ascending doc_id
    (nulls first, rows of one doc_id by text). A null or empty text is the end
    id alone. Returns, from storage, the list of shards: part, shard, file,
    n_docs, n_ids. A task that runs again writes the same files again, each
    moved into place only when complete.
    """
    key_type = pa.array([], _arrow_type(docs)).type
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder)
        tokenizer, part = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        wide = tokenizer.tokenizer.get_vocab_size() > 1 << 16
        keys, held, size, shard = [], [], 0, 0

        def put() -> pa.RecordBatch:
            name = f"part-{part:06d}-{shard:05d}.npz"
            with store.open_output_stream(made := f"{folder}/_{uuid.uuid4().hex}") as out:
                out.write(shard_bytes(pa.array(keys, key_type), held, wide))
            store.move(made, f"{folder}/{name}")
            return pa.RecordBatch.from_pylist(
                [{"part": part, "shard": shard, "file": name, "n_docs": len(keys), "n_ids": size}], listing
            )

        for batch in (s for b in batches for s in slices(b)):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"].to_pylist()), strict=True):
                keys.append(doc_id)
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= shard_ids:
                    yield put()
                    keys, held, size, shard = [], [], 0, shard + 1
        if keys:
            yield put()

    listing = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])
    made = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "part int, shard int, file string, n_docs long, n_ids long")
    )
    made.write.parquet(f"{path}/_shards")
    return docs.sparkSession.read.parquet(f"{path}/_shards")


def read_shards(shards: DataFrame, path: str, key_kind: str = "long") -> DataFrame:
    """Every document of the shards under ``path``: doc_id, start (ids of all
    documents before it), n_tokens and ids (little-endian, 32 bits each).

    The running total goes over the list of shards, one row for millions of
    ids.
    """
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(files: list, firsts: list) -> Iterator[tuple]:
        store, folder = fs.FileSystem.from_uri(path)
        for name, first in zip(files, firsts, strict=True):
            with store.open_input_file(os.path.join(folder, name)) as file:
                keys, ends, ids = read_shard(file.read())
            start = 0
            for key, end in zip(keys.to_pylist(), ends.values().tolist(), strict=True):
                yield key, first + start, end - start, ids[start:end].astype("<u4").tobytes()
                start = end

    placed = shards.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    return map_columns(
        placed.repartition(tasks, "file"), ["file", "first"], f"doc_id {key_kind}, start long, n_tokens long, ids binary", read
    )


def _arrow_type(docs: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(docs.schema["doc_id"].dataType)


def encode_corpus(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write all documents as shards under ``path`` and read them back."""
    return read_shards(write_shards(docs, path, tokenizer_path, end_id), path, kind_of(docs, "doc_id"))
