"""Scans of single documents and urls against plain restatements."""

from __future__ import annotations

import random
import re
from collections import Counter

from bourse.llm.decontaminate import drop_contaminated, find_contamination, passage_indexes
from bourse.llm.language import identify_languages, learn_languages
from bourse.llm.quality import judge_documents, keep_good_documents
from bourse.llm.secret_scan import RULES, find_secrets, redacted, scanner
from bourse.llm.url_filter import judge_urls

# Made-up credentials.
SECRETS = ["password = 'abcDEF123'", "api_key:xyz12", "API_KEY: \"xyz123\"", "AKIA" + "Z9" * 9, "AKIA123", "0f" * 13, "0f" * 11,
           "secret:token:abcdef", "token==abcdef", "secrettoken= a=b=c=", "ghp_" + "a1" * 20, "é", "ü ", "passwd", "=", ":", "-----BEGIN RSA PRIVATE KEY-----"]


def plain_secrets(text: str) -> list[tuple]:
    found = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(f"(?P<head>{rule.head})(?P<body>{rule.body})", text, re.A | (re.I if rule.any_case else 0)):
            if len(m["body"]) >= rule.least:
                found.append((m.start(), order, m.end(), rule.kind))
    return [(s, e, k) for s, _, e, k in sorted(found)]


def test_secrets(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choices([*SECRETS, " ", "\n", "x", "1f"], k=pick.randint(1, 14))) for _ in range(1500)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs).collect()}
    assert found == {**{i: plain_secrets(t) for i, t in enumerate(texts)}, None: []}
    clean = docs.select("doc_id", redacted(docs["text"]).alias("text")).collect()
    assert clean[-1].text is None
    assert all(len(found[r.doc_id]) == 0 or r.text != texts[r.doc_id] for r in clean[:-1])
    assert scanner(RULES).spans(b"a password=hunter22 b") == [(2, 19, 0)]


def test_quality(docs, rows):
    def measured(text: str | None) -> tuple:
        words = re.findall(r"[^ \t-\r]+", text or "")
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen, covered = Counter(runs), set()
        for i, run in enumerate(runs):
            covered |= set(range(i, i + 8)) if seen[run] > 1 else set()
        lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    found = judge_documents(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == Counter((i, *measured(t)) for i, t in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed and r.failure_rate <= 0.5)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in found if r.kept)


def test_bad_hosts_lose_their_documents_and_small_ones_get_the_usual_rate(spark):
    good, bad = " ".join(f"word{i}" for i in range(30)), "too short"
    rows = [(f"good{h}", good) for h in range(20) for _ in range(50)] + [("bad", bad)] * 60 + [("bad", good)] * 5 + [("new", bad), ("new", good), (None, good)]
    docs = spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(rows)], "doc_id long, source string, text string")
    kept = Counter(r.source for r in keep_good_documents(docs).collect())
    assert kept == {**{f"good{h}": 50 for h in range(20)}, "new": 1, None: 1}


def test_contamination(spark, docs, rows, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    items = [(1, texts[2]), (2, " ".join(texts[40].split()[20:45])), (10, "one"), (11, "One"), (12, None), (13, "..."), (None, "two words"), (14, texts[41][:80].upper())]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = Counter()
    for i, t in rows:
        w, hit, ids = words(t), set(), set()
        for item, passage in items:
            p = words(passage)
            for run in {tuple(p[k : k + 10]) for k in range(max(1, len(p) - 9))} if p else ():
                for k in range(len(w) - len(run) + 1):
                    if tuple(w[k : k + len(run)]) == run:
                        hit |= set(range(k, k + len(run)))
                        ids |= {str(item)} - {"None"}
        expected[i, len(w), len(hit), tuple(sorted(ids))] += 1
    assert Counter((*r[:3], tuple(r[3])) for r in find_contamination(docs, table).collect()) == expected
    clean = drop_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert Counter(r.doc_id for r in clean.collect()) == Counter({k[0]: 0 for k in expected}) + Counter(i for (i, _, n, _), c in expected.items() for _ in range(c) if not n)
    assert len(list(passage_indexes(table, 10, most_bytes=1))) > 3
    assert find_contamination(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_many_parts_of_items_are_merged(spark, docs, texts, monkeypatch):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:45])], "item_id long, text string")
    whole = sorted(map(str, find_contamination(docs, table).collect()))
    monkeypatch.setattr(passage_indexes, "__defaults__", (20_000,))
    assert sorted(map(str, find_contamination(docs, table).collect())) == whole


def test_urls(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), (None, "block")]
    urls = [None, "", "no scheme/en/", "http://a.example.NET/en/1?x", "http://example.net", "http://example.net/", "https://example.net/enx/", "ftp://x.org/fr", "ftp://x.org/fr/a/b#c",
            "http://example.com/de/?q", "http://myexample.com/de/", "http://ex.com:80/a://b/", "http://net/en/", "x\n://a.net/\nb", "http://example.net/en/1", "http://example.net/en/1"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(rules, "rule string, verdict string"))
    expected = []
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [(r, v) for r, v in rules if r and ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        expected.append((i, host, path, *max(fits, key=lambda x: len(x[0]), default=(None, "allow"))))
    assert sorted(map(tuple, found.collect())) == expected


def test_languages_of_held_out_documents(spark, small_lake):
    docs = spark.read.parquet(f"{small_lake}/documents.parquet")
    model = learn_languages(docs.where("doc_id % 3 != 1"))
    held_out = docs.where("doc_id % 3 = 1")
    found = {r.doc_id: r for r in identify_languages(held_out, model).collect()}
    truth = {r.doc_id: r for r in held_out.collect()}
    assert sum(found[i].lang_pred == truth[i].lang for i in truth) >= 0.95 * len(truth)
    long = {r.lang: r.text[:2000] for r in docs.where("length(text) > 2000").collect()}
    mixed = model.mixture(long["en"] + " " + long["de"])
    assert set(mixed) == {"en", "de"} and min(mixed.values()) > 0.3
    assert model.mixture(None) == model.mixture("12 ...") == {}
    odd = identify_languages(spark.createDataFrame([(None, None), (1, "1"), (1, "1")], "doc_id long, text string"), learn_languages(docs.limit(0)))
    assert [(r.lang_pred, r.score) for r in odd.collect()] == [("und", 0.0)] * 3
