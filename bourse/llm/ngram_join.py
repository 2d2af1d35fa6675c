"""Join documents whose sets of word n-grams overlap almost entirely.

Put every set in one global order. Two sets that overlap enough then share a
gram among their first few, the prefix; if both prefixes are longer by k, they
share k more. Each document picks its own k: the grams' document counts tell how
many others a prefix would meet, and since k grams may be ignored, the k most
common ones are. So a passage that very many documents hold seldom brings them
together, and a pair is compared in full only after sharing k + 1 grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.arrow import kind_of, map_columns
from bourse.llm.graph import components
from bourse.llm.near_dup import PLACES, parity, shingles
from bourse.llm.words import WordHashes
from bourse.session import run_dir

ODD = [f"odd{i}" for i in range(PLACES // 64)]


def spare(n: int, percent: int) -> int:
    """How many of ``n`` grams a similar set may lack."""
    return n * (100 - percent) // 100


def most_matches(n: int) -> int:
    """The number of shared grams that the longest prefix of a set allows to
    demand."""
    return n // 10 + 1


def demanded(n: int, percent: int) -> int:
    """The most that a set can demand, so that even the smallest similar one
    has a long enough prefix."""
    return most_matches(n - spare(n, percent))


def sign(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets), prefix (the longest
    one, in order) and odd (the parity of the number of grams at each place)."""
    hashes = WordHashes()

    def one(doc_ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(doc_ids, texts, strict=True):
            found = shingles(text, size, hashes)
            if n := len(found):
                prefix = found[: spare(n, percent) + most_matches(n)].view(np.int64)
                yield doc_id, n, xxhash.xxh3_128_digest(found.tobytes()), prefix.tolist(), parity(found).tolist()
            else:
                yield doc_id, 0, None, None, None

    schema = f"doc_id {kind_of(docs, 'doc_id')}, n_shingles long, set_key binary, prefix array<long>, odd array<long>"
    return map_columns(docs, ["doc_id", "text"], schema, one)


def choose_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """doc_id, n, matches (the shared grams it demands), probes (the grams it
    looks others up by) and held (all shared grams of its longest prefix, each
    with the demand from which it counts).

    A gram of one document alone finds nothing and is left out; so are
    documents with too few shared grams for any link.
    """
    # Texts that share a doc_id are told apart by a hash in the low half.
    key = F.col("n_shingles") * (1 << 32) + F.pmod(F.xxhash64("set_key"), F.lit(1 << 32))
    grams = sets.select("doc_id", key.alias("key"), F.posexplode("prefix").alias("at", "gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("docs")).where("docs > 1")
    shared = grams.join(common, "gram").groupBy("doc_id", "key").agg(F.collect_list(F.struct("at", "gram", "docs")).alias("shared"))

    def choose(doc_ids: list, keys: list, shared: list) -> Iterator[tuple]:
        for doc_id, key, found in zip(doc_ids, keys, shared, strict=True):
            n = key >> 32
            most = demanded(n, percent)
            if len(found) < most:
                continue
            at, gram, docs = (np.array([x[c] for x in found]) for c in ("at", "gram", "docs"))
            since = np.maximum(1, at - spare(n, percent) + 1)
            rare = np.lexsort((gram, docs))
            costs = {}
            for k in {1 << i for i in range(most.bit_length())} | {most}:
                kept = rare[since[rare] <= k]
                kept = kept[: max(0, len(kept) - k + 1)]
                # Rows looked up, and comparisons that at most so many can cause.
                costs[(docs[kept] - 1).sum() * (1 + 20 / k), k] = kept
            (_, matches), probes = min(costs.items(), key=lambda c: c[0])
            yield doc_id, n, matches, gram[probes].tolist(), list(zip(gram.tolist(), since.tolist(), strict=True))

    schema = f"doc_id {kind_of(sets, 'doc_id')}, n long, matches int, probes array<long>, held array<struct<gram:long,since:int>>"
    return map_columns(shared, ["doc_id", "key", "shared"], schema, choose)


def close(percent: int) -> Column:
    """Whether two sets, a the larger, may overlap enough: by their sizes, and
    by the places where one has an odd and the other an even number of grams,
    which each take a gram that only one of them has."""
    unlike = sum((F.bit_count(F.col(f"a.{o}").bitwiseXOR(F.col(f"b.{o}"))) for o in ODD), F.lit(0))
    sizes = F.col("a.n") + F.col("b.n")
    return (100 * F.col("b.n") >= percent * F.col("a.n")) & ((100 + percent) * unlike <= (100 - percent) * sizes)


def confirm(pairs: DataFrame, chosen: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b), a the larger, that share as many prefix grams as a
    demands and whose full sets are similar."""
    spark, path, hashes = docs.sparkSession, run_dir(docs.sparkSession, "ngram-join"), WordHashes()
    grams = lambda held: F.transform(F.filter(held, lambda x: x["since"] <= F.col("matches")), lambda x: x["gram"])
    (
        pairs.distinct()
        .join(chosen.select(F.col("doc_id").alias("a"), "matches", F.col("held").alias("held_a")), "a")
        .join(chosen.select(F.col("doc_id").alias("b"), F.col("held").alias("held_b")), "b")
        .where(F.size(F.array_intersect(grams("held_a"), grams("held_b"))) >= F.col("matches"))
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


def link_similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each document's doc_id, n_shingles and component_id.

    Documents are linked when their sets of distinct ``size``-word shingles
    (A-Z in lower case) have an intersection of at least ``percent`` % of
    their union; no such link is missed. The component_id is the smallest
    doc_id reachable over links. A document without words is linked with none,
    one with fewer than ``size`` words is a single shingle. Rows of one doc_id
    count as one document in links; a row with a null doc_id is linked with
    equal sets only. An empty table gives no rows.

    Equal sets are one node. Every document is first compared with the
    smallest doc_id that it meets, which joins most large groups; then only
    with those in other components.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "ngram-join")
    sign(docs, size, percent).write.parquet(f"{path}/all")
    every = spark.read.parquet(f"{path}/all")
    (
        every.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value(F.struct("n_shingles", "prefix", "odd")).alias("s"))
        .select("set_key", "doc_id", "s.*")
        .write.parquet(f"{path}/sets")
    )
    sets = spark.read.parquet(f"{path}/sets")
    choose_prefixes(sets.where("doc_id is not null"), percent).write.parquet(f"{path}/chosen")
    chosen = spark.read.parquet(f"{path}/chosen")
    sketches = sets.select("doc_id", *[F.get("odd", F.lit(i)).alias(o) for i, o in enumerate(ODD)])

    held = chosen.select("doc_id", F.explode("held.gram").alias("gram"))
    centers = held.groupBy("gram").agg(F.min("doc_id").alias("center"))
    met = held.join(centers, "gram").groupBy("doc_id").agg(F.min("center").alias("center")).where("doc_id != center")
    sizes = chosen.select("doc_id", "n")
    sized = met.join(sizes, "doc_id").join(sizes.toDF("center", "center_n"), "center")
    larger = F.struct("n", "doc_id") > F.struct(F.col("center_n").alias("n"), F.col("center").alias("doc_id"))
    first = sized.select(F.when(larger, F.col("doc_id")).otherwise(F.col("center")).alias("a"), F.when(larger, F.col("center")).otherwise(F.col("doc_id")).alias("b"))
    confirm(first, chosen, docs, size, percent).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    placed = chosen.join(components(links).toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).join(sketches, "doc_id")
    columns = ["doc_id", "n", "component", *ODD]
    a = placed.select(*columns, "matches", F.explode("probes").alias("gram")).alias("a")
    b = placed.select(*columns, F.explode("held").alias("x")).select(*columns, "x.*").alias("b")
    apart = (F.col("a.component") != F.col("b.component")) & (F.struct("a.n", "a.doc_id") > F.struct("b.n", "b.doc_id")) & (F.col("b.since") <= F.col("a.matches"))
    across = a.join(b, (F.col("a.gram") == F.col("b.gram")) & apart & close(percent)).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
    confirm(across, chosen, docs, size, percent).write.parquet(f"{path}/more")

    whole = components(links.union(spark.read.parquet(f"{path}/more"))).toDF("first", "component")
    groups = sets.select("set_key", F.col("doc_id").alias("first")).join(whole, "first", "left")
    return (
        every.select("doc_id", "n_shingles", "set_key")
        .join(groups.hint("rebalance"), "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )
