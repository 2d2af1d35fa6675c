"""Turn raw documents into training sequences, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
before the next stage reads it; all but the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.decontaminate import drop_contaminated
from bourse.llm.near_dup import keep_first_of_groups
from bourse.llm.packing import pack_documents
from bourse.llm.quality import keep_good_documents
from bourse.llm.secret_scan import redacted
from bourse.llm.tokens import tokenizer_file
from bourse.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop short and repetitive documents, and hosts that mostly fail."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its word runs."""
    return keep_first_of_groups(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def secret_scan(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a secret's kind in its place; all documents stay."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of power-of-two length."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a lake; each result is written under
    the shared folder and read again."""
    path = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
