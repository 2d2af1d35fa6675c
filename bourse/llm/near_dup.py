"""Group documents whose sets of word shingles are nearly the same.

Every set is summed up by the minima of many hash functions. Bands of minima
find candidates; of each minimum two low bits are kept, and counting equal
ones, corrected for chance, estimates a candidate pair's similarity. A second
sketch, the parity of the number of shingles at each of 1024 places, bounds how
much two sets differ. What remains is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.arrow import kind_of, map_columns
from bourse.llm.graph import components
from bourse.llm.words import LOWER, WordHashes, joined
from bourse.session import run_dir

BANDS, ROWS = 32, 5
MINIMA = BANDS * ROWS
PLACES = 1024
#: Estimates of links at the least similarity vary by 0.038. One lies lower by
#: this much with a chance of 4 in a million, about that of a miss by all bands.
SLACK = 0.17
SEEDS = np.random.default_rng(20).integers(1 << 31, 1 << 32, (2, MINIMA, 1), np.uint64).astype(np.uint32) | np.uint32(1)


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower
    case; of a shorter text, of all its words as one run."""
    words = hashes.of((text or "").encode().translate(LOWER).split())
    if not len(words):
        return words
    runs = words[: max(1, len(words) - size + 1)]
    for i in range(1, min(size, len(words))):
        runs = joined(runs, words[i : i + len(runs)])
    return np.unique(runs)


def minima(found: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    least, short = np.full(MINIMA, 0xFFFFFFFF, np.uint32), (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(least, (short[i : i + 2048] * SEEDS[0] + SEEDS[1]).min(axis=1), out=least)
    return least


def parity(found: np.ndarray) -> np.ndarray:
    """Whether the number of shingles at each place is odd, packed."""
    odd = np.bincount((found & np.uint64(PLACES - 1)).astype(np.int64), minlength=PLACES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets), bands (a key for
    each band of minima), bits (two low bits of each minimum, packed) and odd
    (the parity of each place, packed)."""
    hashes = WordHashes()

    def sign(doc_ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(doc_ids, texts, strict=True):
            found = shingles(text, size, hashes)
            if not len(found):
                yield doc_id, 0, None, None, None, None
                continue
            least = minima(found)
            keys = [xxhash.xxh3_64_intdigest(band.tobytes(), i) - (1 << 63) for i, band in enumerate(least.reshape(BANDS, ROWS))]
            low = (least & 3).astype(np.uint64).reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)
            bits = np.bitwise_or.reduce(low, axis=1).view(np.int64).tolist()
            yield doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), keys, bits, parity(found).tolist()

    schema = f"doc_id {kind_of(docs, 'doc_id')}, n_shingles long, set_key binary, bands array<long>, bits array<long>, odd array<long>"
    return map_columns(docs, ["doc_id", "text"], schema, sign)


def estimate(left: Column, right: Column) -> Column:
    """Similarity from the low bits of two documents' minima: the share that
    agrees, less the quarter of the others that agree by chance."""
    apart = F.lit(0)
    for i in range(MINIMA // 32):
        x = left[f"bits{i}"].bitwiseXOR(right[f"bits{i}"])
        apart += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return 1 - apart / F.lit(MINIMA * 0.75)


def may_link(left: str, right: str, percent: int) -> Column:
    """Whether two sketches leave a link possible.

    Each place of unlike parity holds a shingle of one set alone. Linked sets
    have at most (100 - percent) / (100 + percent) of their sizes' sum of
    these, so this bound never loses a link.
    """
    a, b = F.col(left), F.col(right)
    unlike = sum((F.bit_count(a[f"odd{i}"].bitwiseXOR(b[f"odd{i}"])) for i in range(PLACES // 64)), F.lit(0))
    close = (100 + percent) * unlike <= (100 - percent) * (a["n_shingles"] + b["n_shingles"])
    return close & (estimate(a, b) >= percent / 100 - SLACK)


def confirm(pairs: DataFrame, signed: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose full sets are similar enough."""
    spark, path, hashes = docs.sparkSession, run_dir(docs.sparkSession, "near-dup"), WordHashes()
    sketches = signed.select("doc_id", "sketch")
    (
        pairs.distinct()
        .join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .where(may_link("sketch_a", "sketch_b", percent))
        .select("a", "b")
        .write.parquet(f"{path}/likely")
    )
    likely = spark.read.parquet(f"{path}/likely")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def sets(doc_ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(doc_ids, texts, strict=True):
            yield doc_id, shingles(text, size, hashes).view(np.int64).tolist()

    # The ids grow with the corpus, so they are never broadcast.
    texts = docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi")
    map_columns(texts, ["doc_id", "text"], f"doc_id {kind_of(docs, 'doc_id')}, found array<long>", sets).write.parquet(f"{path}/sets")
    held = spark.read.parquet(f"{path}/sets")
    common = F.size(F.array_intersect("found_a", "found_b"))
    return (
        likely.join(held.toDF("a", "found_a"), "a")
        .join(held.toDF("b", "found_b"), "b")
        .where(100 * common >= percent * (F.size("found_a") + F.size("found_b") - common))
        .select("a", "b")
    )


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each document's doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of distinct ``size``-word shingles
    have an intersection of at least ``percent`` % of their union. The
    component_id is the smallest doc_id reachable over links, and that
    document is kept. A document without words is linked with none. Rows of
    one doc_id count as one document in links; a row with a null doc_id is
    linked with equal sets only.

    Equal sets are one node. Each is first compared with the smallest doc_id
    that shares a band with it, which joins most large groups; where members
    of a band's bucket still lie in several components, all pairs across these
    are compared. Bands miss a pair at the least
    similarity with a chance of 3 in a million.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "near-dup")
    signatures(docs, size).write.parquet(f"{path}/all")
    every = spark.read.parquet(f"{path}/all")
    # Single fields, not arrays: a join compares them for very many pairs.
    fields = [F.get(name, F.lit(i)).alias(f"{name}{i}") for name, n in (("bits", MINIMA // 32), ("odd", PLACES // 64)) for i in range(n)]
    (
        every.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value(F.struct("bands", F.struct("n_shingles", *fields).alias("sketch"))).alias("s"))
        .select("set_key", "doc_id", "s.*")
        .write.parquet(f"{path}/sets")
    )
    signed = spark.read.parquet(f"{path}/sets")
    banded = signed.where("doc_id is not null").select("doc_id", F.explode("bands").alias("band"))
    centers = (
        banded.groupBy("band")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("center"))
        .where("n > 1")
        .select("band", "center")
        .hint("rebalance")
    )
    near = lambda some: confirm(some.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), signed, docs, size, percent)
    first = banded.join(centers, "band").groupBy("doc_id").agg(F.min("center").alias("center"))
    near(first.where("doc_id != center").toDF("a", "b")).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    placed = banded.join(components(links).toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    left = placed.join(split.select("band").hint("rebalance"), "band").join(signed.select("doc_id", "sketch"), "doc_id").select("band", "doc_id", "component", "sketch")
    across = (
        left.toDF("band", "a", "in_a", "sketch_a")
        .join(left.toDF("band", "b", "in_b", "sketch_b"), "band")
        .where((F.col("in_a") < F.col("in_b")) & may_link("sketch_a", "sketch_b", percent))
        .select("a", "b")
    )
    near(across).write.parquet(f"{path}/more")
    whole = components(links.union(spark.read.parquet(f"{path}/more"))).toDF("first", "component")
    groups = signed.select("set_key", F.col("doc_id").alias("first")).join(whole, "first", "left")
    return (
        every.select("doc_id", "n_shingles", "set_key")
        .join(groups.hint("rebalance"), "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def keep_first_of_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all columns; of
    rows that repeat a doc_id and text, one. Rows with a null doc_id stay."""
    gone = group_near_duplicates(docs, size, percent).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept and doc_id is not null")
    ids = docs.where("doc_id is not null").join(gone.select("doc_id"), "doc_id", "left_anti")
    return ids.dropDuplicates(["doc_id", "text"]).select(docs.columns).union(docs.where("doc_id is null"))
