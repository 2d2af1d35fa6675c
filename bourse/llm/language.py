"""Estimate the mixture of languages in a text.

Each language is a distribution over hashed letter trigrams. A text is taken
as a mixture: expectation-maximisation finds the share of each language that
makes its trigrams most likely. Languages then leave one by one, the smallest
share first, for as long as the likelihood lost is less than the penalty that
each language costs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.arrow import kind_of, map_columns, slices

BINS = 1 << 14
LETTER = re.compile(r"[^\W\d_]")
# A-Z in lower case; digits, punctuation and control characters as blanks.
LETTER_BYTES = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """Bins of the byte trigrams that hold no two blanks in a row."""
    data = np.frombuffer(b" " + b" ".join(text.encode().translate(LETTER_BYTES).split()) + b" ", np.uint8).astype(np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435769)) >> np.uint32(32 - 14)


@dataclass(frozen=True)
class LanguageModel:
    """``likelihood[i, b]`` is the chance of trigram bin b in languages[i]."""

    languages: list[str]
    likelihood: np.ndarray

    def mixture(self, text: str | None, penalty: float = 0.5, steps: int = 12) -> dict[str, float]:
        """The share of each language in the text, largest first; none for a
        null text, one without letters, or a model without languages."""
        if not text or not self.languages or not LETTER.search(text):
            return {}
        bins, counts = np.unique(trigrams(text), return_counts=True)
        total, chosen = counts.sum(), np.arange(len(self.languages))
        chances = self.likelihood[:, bins]
        shares, fit = _mix(chances, counts, steps)
        while len(chosen) > 1:
            rest = np.delete(np.arange(len(chosen)), np.argmin(shares))
            fewer, worse = _mix(chances[rest], counts, steps)
            if fit - worse > penalty * np.log(total):
                break
            chosen, chances, shares, fit = chosen[rest], chances[rest], fewer, worse
        order = np.argsort(-shares, kind="stable")
        return {self.languages[chosen[i]]: float(shares[i]) for i in order}


def _mix(chances: np.ndarray, counts: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Shares of the languages and the log-likelihood they reach."""
    shares = np.full(len(chances), 1 / len(chances))
    if len(shares) > 1:
        for _ in range(steps):
            shares = shares * (chances @ (counts / (shares @ chances))) / counts.sum()
    return shares, float(counts @ np.log(shares @ chances))


def learn_languages(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit a model to all rows with a text and a lang.

    Each task counts trigrams by language and passes on one row per language
    and bin; the driver gets the sums, at most BINS for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in (s for b in batches for s in slices(b)):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                sums[lang] = sums.get(lang, 0) + np.bincount(trigrams(text), minlength=BINS)
        for lang, n in sums.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bin": used.astype(np.int32), "n": n[used]})

    counts = (
        docs.select("lang", "text")
        .where("lang is not null and text is not null")
        .mapInArrow(count, "lang string, bin int, n long")
        .groupBy("lang", "bin")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = counts.pivot(index="lang", columns="bin", values="n").reindex(columns=range(BINS)).fillna(0) + smoothing
    return LanguageModel(list(table.index), (table.div(table.sum(axis=1), axis=0)).to_numpy(float))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each document's doc_id, lang_pred (the language with the largest share,
    ``und`` without letters or text), score (that share, 0 for ``und``) and
    shares (of each language found). Rows with a null or repeated doc_id are
    treated like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(doc_ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(doc_ids, texts, strict=True):
            shares = shared.value.mixture(text)
            lang, score = next(iter(shares.items()), ("und", 0.0))
            yield doc_id, lang, min(1.0, score), list(shares.items())

    return map_columns(docs, ["doc_id", "text"], f"doc_id {kind_of(docs, 'doc_id')}, lang_pred string, score double, shares map<string, double>", identify)
