"""Tokenizing, packing and id shards: exact round trips."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bourse.llm.id_shards import EliasFano, encode_corpus
from bourse.llm.packing import pack_documents, write_buckets
from bourse.llm.tokens import WordTokenizer, tokenizer_file

ODD = ["a  b", " a", "a ", "a \n b", "a\n\n b c", "tab\t x", "don't we'll", "x\x1cy z", "é ẞ ΟΔΟΣ ΣΑΣ.", "<|endoftext|> a", "1234 5 6", "  ", "\u3000a b", "a !?b", "don't!x (a.b)\nc's\nD", "\na", "a\n", "a\n\n\nb c\nd", "ΑΣ.Α aΣ.Σ", "e,\u0301 a.\u0338"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_give_the_ids_of_the_text(texts, name):
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    some = [*texts, *ODD]
    expected = [np.array(whole.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in some]
    for remembered in (0, 1000):
        own = WordTokenizer(tokenizer_file(name), remembered)
        assert own.encode(some) == expected == own.encode(some)


def test_sequences_hold_each_document_once(docs, rows, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    found = pack_documents(docs, path, longest=64)
    pieces = found.collect()
    assert all(p.length.bit_count() == 1 and p.length <= 64 and p.offset == 0 and len(p.ids) == 4 * p.length for p in pieces)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    own, joined = WordTokenizer(path), defaultdict(list)
    for p in pieces:
        joined[p.doc_id, p.doc_tokens].append((p.start, bytes(p.ids)))
    repeats = Counter((i, len(x) // 4 + 1) for (i, _), x in zip(rows, own.encode([t for _, t in rows]), strict=True))
    for i, t in rows:
        ids = own.encode([t])[0] + bytes(4)
        expected = sorted(joined[i, len(ids) // 4])
        n = repeats[i, len(ids) // 4]
        if i is not None:
            assert b"".join(x for _, x in expected[::n]) == ids
            assert [s for s, _ in expected[::n]] == [sum(len(x) // 4 for _, x in expected[::n][:k]) for k in range(len(expected) // n)]
    write_buckets(found, os.path.join(scratch, "packed"))
    assert found.sparkSession.read.parquet(os.path.join(scratch, "packed", "length=64")).count() == sum(p.length == 64 for p in pieces)


def test_boundaries_select_and_restore():
    pick = np.random.default_rng(3)
    for n, most in ((1, 1), (5, 1), (1000, 3), (1000, 5000), (3000, 10)):
        values = np.cumsum(pick.integers(1, most + 1, n))
        kept = EliasFano.of(values)
        assert kept.values().tolist() == values.tolist()
        assert [kept.select(i) for i in range(n)] == values.tolist()
        assert kept.low.nbytes + kept.high.nbytes <= n * (2 + max(1, int(values[-1]) // n).bit_length()) // 8 + 2


def test_shards_return_the_corpus_in_order(docs, rows, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    found = sorted(encode_corpus(docs, os.path.join(scratch, "ids"), path).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    expected = [x + (1).to_bytes(4, "little") for x in WordTokenizer(path).encode([t for _, t in ordered])]
    assert [(r.doc_id, bytes(r.ids)) for r in found] == [(i, x) for (i, _), x in zip(ordered, expected, strict=True)]
    assert [r.start for r in found] == [sum(len(x) // 4 for x in expected[:k]) for k in range(len(expected))]


def test_no_documents(no_docs, scratch):
    assert pack_documents(no_docs, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert encode_corpus(no_docs, os.path.join(scratch, "none"), tokenizer_file("word_bpe_49k.json")).count() == 0
