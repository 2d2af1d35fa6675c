"""The corpus operators over the tables of a lake, one row per document, page
or piece, with digests in place of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm import (
    byte_dedup,
    decontaminate,
    id_shards,
    language,
    manifest,
    near_dup,
    ngram_join,
    packing,
    passage_dedup,
    periodic,
    quality,
    secret_scan,
    url_filter,
)
from bourse.llm.tokens import tokenizer_file
from bourse.session import run_dir

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Removal of 400-byte strings that occur again: doc_id, n_bytes,
    n_removed, n_spans, kept_sha256."""
    found = byte_dedup.remove_repeated_bytes(documents(spark, root))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document: counts of the three base kinds, a digest of
    their spans and all spans as text."""
    found = secret_scan.find_secrets(documents(spark, root))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(text(base), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of at most 1024 tokens, with a checksum of the ids."""
    found = packing.pack_documents(documents(spark, root), tokenizer_file("byte_bpe_50k.json"))
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality.judge_documents(documents(spark, root)).select("doc_id", *quality.MEASURES, "base_failed", "kept", "host", "failure_rate")


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Position, length and checksum of each document in the id shards."""
    found = id_shards.encode_corpus(documents(spark, root), run_dir(spark, "id-shards"), tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The deciding rule and verdict of each page's url."""
    return url_filter.judge_urls(spark.read.parquet(f"{root}/pages.parquet"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, by a model fitted to two thirds of them."""
    docs = documents(spark, root)
    held_out = F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 3 == 1, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    held_out = F.coalesce(F.crc32(found["doc_id"].cast("string")) % 3 == 1, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_dup.group_near_duplicates(documents(spark, root), size=2, percent=80)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return ngram_join.link_similar_documents(documents(spark, root), size=4, percent=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Removal of 50-word passages of earlier documents: doc_id, n_words,
    n_removed, kept_sha256."""
    found = passage_dedup.remove_repeated_passages(documents(spark, root))
    return found.withColumn("kept_sha256", F.sha2(F.col("kept").cast("binary"), 256)).drop("kept")


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = decontaminate.find_contamination(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_proofs(docs: DataFrame, received: str = "text") -> DataFrame:
    """Place and proof of each document in the corpus's hash tree."""
    return manifest.prove_documents(docs, received).withColumnRenamed("proof", "proof_sha256")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in each document, the one with most periods,
    and digests of all runs and of the text without repeats."""
    found = periodic.collapse_runs(docs)
    # Exact: a run has more periods if its length times the other's period is greater.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda held, run: F.when(more(run, held), run).otherwise(held))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
