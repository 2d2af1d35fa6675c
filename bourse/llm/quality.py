"""Quality rules on documents and on the hosts they come from.

A document's own rules catch what is short or repeats itself. Its host's
record catches the rest: failures are counted by host, rates of hosts with
few documents are drawn towards the usual rate by a beta prior fitted to all
hosts, and every document of a host that mostly fails is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.arrow import kind_of, map_columns
from bourse.session import run_dir

SPACE = b" \t\n\x0b\x0c\r"  # what bytes.split() splits at
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measures(text: str | None) -> tuple[int, ...]:
    """MEASURES of one text: words, code points in words, symbols, lines with
    a word that equal an earlier line, and words in runs of eight words that
    occur more than once."""
    data = (text or "").encode()
    words = data.split()
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = b"".join(number[w].to_bytes(4, "little") for w in words) if len(number) < len(words) else b""
    runs = [ids[i : i + 4 * WINDOW] for i in range(0, len(ids) - 4 * WINDOW + 1, 4)]
    repeated = 0
    if len(set(runs)) < len(runs):
        seen, covered = Counter(runs), 0
        for i, run in enumerate(runs):
            if seen[run] > 1:
                repeated += i + WINDOW - max(covered, i)
                covered = i + WINDOW
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(data.translate(None, SPACE).decode()),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def base_failed() -> Column:
    """Under 20 words, or over 30 % of the words in repeated runs."""
    return F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")


def measure_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host, the MEASURES and base_failed of every document."""

    def measure(doc_ids: list, hosts: list, texts: list) -> Iterator[tuple]:
        for doc_id, name, text in zip(doc_ids, hosts, texts, strict=True):
            yield doc_id, name, *measures(text)

    schema = f"doc_id {kind_of(docs, 'doc_id')}, host {kind_of(docs, host)}, " + ", ".join(f"{m} long" for m in MEASURES)
    return map_columns(docs, ["doc_id", host, "text"], schema, measure).withColumn("base_failed", base_failed())


def host_rates(measured: DataFrame) -> DataFrame:
    """host, n_docs, n_failed and failure_rate, shrunk by the beta prior that
    the hosts' own rates suggest.

    The prior's mean is the overall rate; its weight, in documents, follows
    from how far the rates spread beyond what chance explains. The counts are
    written to the shared folder, so the texts are read once for them.
    """
    spark = measured.sparkSession
    path = run_dir(spark, "host-counts")
    measured.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"), F.count("*").alias("hosts")).first()
    mean = (total.failed or 0) / max(1, total.docs or 0)
    chance = mean * (1 - mean)
    spread = counts.agg(F.sum(F.col("n_docs") * (F.col("n_failed") / F.col("n_docs") - F.lit(mean)) ** 2)).first()[0] or 0.0
    # The weighted spread is chance * (hosts - 1) plus what true differences
    # between hosts add for each document.
    true_variance = max(0.0, spread - chance * (total.hosts - 1)) / max(1, total.docs or 0)
    weight = min(1000.0, max(2.0, chance / true_variance - 1)) if true_variance > 0 else 1000.0
    return counts.withColumn("failure_rate", (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight)))


def judge_documents(docs: DataFrame, host: str = "source", worst: float = 0.5) -> DataFrame:
    """Every document's measures, base_failed, its host's failure_rate and
    kept: neither base_failed nor of a host that fails at a rate over
    ``worst``.

    A null text has no words and fails. Documents with a null host form one
    host. Rows with a null or repeated doc_id are judged like any other.
    """
    measured = measure_documents(docs, host)
    rates = host_rates(measured).select(F.col("host").alias("rated"), "failure_rate")
    return (
        measured.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left")
        .drop("rated")
        .withColumn("kept", ~F.col("base_failed") & (F.col("failure_rate") <= worst))
    )


def keep_good_documents(docs: DataFrame, host: str = "source", worst: float = 0.5) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns."""
    bad = host_rates(measure_documents(docs, host)).where(F.col("failure_rate") > worst).select(F.col("host").alias("_bad_host"))

    @F.pandas_udf("boolean")
    def fails(texts):
        found = texts.map(lambda t: dict(zip(MEASURES, measures(t), strict=True)))
        return found.map(lambda m: m["n_words"] < 20 or 100 * m["n_repeat_words"] > 30 * m["n_words"]).astype(bool)

    return docs.where(~fails("text")).join(bad, docs[host].eqNullSafe(F.col("_bad_host")), "left_anti")
