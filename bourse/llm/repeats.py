"""Find every window of a text that also stands elsewhere in the corpus.

Comparing all windows would shuffle many times the corpus. Instead, runs of
neighbouring windows that share an anchor are compared as wholes. Runs whose
anchor is found once are new and go. Only where one anchor stands in different
surroundings are its windows compared one by one, once for each surrounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bourse.llm.arrow import kind_of, slices
from bourse.llm.windows import runs, stretch_names
from bourse.llm.words import joined
from bourse.session import run_dir

BLOCK = 32  # windows compared one by one travel in blocks of so many

Units = Callable[[str | None], np.ndarray]


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and a key; rows with equal keys are equal."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))


def with_ranges(docs: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Each keyed document with a list of its ``ranges``."""
    rest = [c for c in ranges.columns if c not in ("doc_id", "key")]
    listed = ranges.groupBy("doc_id", "key").agg(F.collect_list(F.struct(*rest)).alias("ranges")).toDF("of_id", "of_key", "ranges")
    here = (F.col("key") == F.col("of_key")) & F.col("doc_id").eqNullSafe(F.col("of_id"))
    return docs.join(listed, here, how).select("doc_id", "key", "text", "ranges")


def repeated_windows(docs: DataFrame, units: Units, window: int, gram: int, older_only: bool) -> DataFrame:
    """The windows of ``window`` units that occur again: doc_id, key, first,
    last (of a range of window starts) and mask (its bits say which starts
    count; null: all).

    With ``older_only`` a window counts if a document with a smaller doc_id
    has it, else if it starts anywhere else at all, its own document included.
    """
    doc_kind, doc_type = kind_of(docs, "doc_id"), to_arrow_type(docs.schema["doc_id"].dataType)
    longs = lambda array: pa.array(array.view(np.int64) if array.dtype == np.uint64 else array)

    def name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            rows, parts = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                for part in runs(units(text), window, gram):
                    rows.append(np.full(len(part.first), row))
                    parts.append((part.first, part.last, part.anchor, part.name))
            if rows:
                at = pa.array(np.concatenate(rows))
                made = [longs(np.concatenate(x)) for x in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(at), batch["key"].take(at), *made], ["doc_id", "key", "first", "last", "anchor", "name"])

    order = F.col("doc_id") if older_only else F.xxhash64("doc_id", "key", "first")
    repeated = (lambda name: F.col("order") > F.min("order").over(name)) if older_only else (lambda name: F.count("*").over(name) > 1)
    anchor, name = Window.partitionBy("anchor"), Window.partitionBy("anchor", "name")
    path = run_dir(docs.sparkSession, "repeats")
    (
        docs.mapInArrow(name_runs, f"doc_id {doc_kind}, key long, first long, last long, anchor long, name long")
        .withColumns({"n": F.count("*").over(anchor), "mixed": F.min("name").over(anchor) != F.max("name").over(anchor)})
        .where("n > 1")
        .withColumn("order", order)
        .withColumns({"repeated": repeated(name), "open": F.col("mixed") & (F.col("order") == F.min("order").over(name))})
        .where("repeated or open")
        .select("doc_id", "key", "first", "last", "anchor", "repeated", "open")
        .write.parquet(path)
    )
    found = docs.sparkSession.read.parquet(path)

    def name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, 1 << 20)):
            out = []
            for doc_id, key, text, ranges in zip(*(batch[c].to_pylist() for c in ("doc_id", "key", "text", "ranges")), strict=True):
                grams, names = stretch_names(units(text), (gram, window))
                for run in ranges:
                    first, last = run["first"], run["last"]
                    place = first + int((grams[first : first + window - gram + 1] >> np.uint64(24)).argmin())
                    # Blocks end at fixed distances before the anchor.
                    while first <= last:
                        block = (place - first) // BLOCK
                        end = min(last, place - block * BLOCK)
                        near = joined(np.array([run["anchor"]]).view(np.uint64), np.array([block], np.uint64)).view(np.int64)[0]
                        out.append((near, doc_id, key, first, names[first : end + 1].view(np.int64)))
                        first = end + 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), blocks.types, strict=True)], schema=blocks)

    blocks = pa.schema([("near", pa.int64()), ("doc_id", doc_type), ("key", pa.int64()), ("first", pa.int64()), ("names", pa.list_(pa.int64()))])
    # Equal windows have equal places in equal blocks, so one shuffle of
    # blocks brings them together.
    same = Window.partitionBy("near", "name")
    single = (
        with_ranges(docs, found.where("open").select("doc_id", "key", "first", "last", "anchor"), "inner")
        .mapInArrow(name_windows, f"near long, doc_id {doc_kind}, key long, first long, names array<long>")
        .repartition("near")
        .select("near", "doc_id", "key", "first", F.posexplode("names").alias("i", "name"))
        .withColumn("order", F.col("doc_id"))
        .withColumn("repeated", repeated(same))
        .where("repeated")
        .groupBy("near", "doc_id", "key", "first")
        .agg(F.bit_or(F.expr("shiftleft(1L, i)")).alias("mask"))
        .select("doc_id", "key", "first", F.col("first").alias("last"), "mask")
    )
    whole = found.where("repeated").select("doc_id", "key", "first", "last", F.lit(None).cast("long").alias("mask"))
    return whole.union(single)


def covered(length: int, window: int, ranges: list[dict] | None) -> np.ndarray:
    """Which units of a text lie in a repeated window."""
    edges = np.zeros(length + 1, np.int64)
    for r in ranges or []:
        if r["mask"] is None:
            edges[r["first"]] += 1
            edges[r["last"] + window] -= 1
        else:
            starts = r["first"] + np.flatnonzero(r["mask"] >> np.arange(BLOCK) & 1)
            edges[starts] += 1
            edges[starts + window] -= 1
    return np.cumsum(edges[:-1]) > 0
