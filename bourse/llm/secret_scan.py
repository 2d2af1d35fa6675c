"""Find secrets in whole texts in one pass over their bytes.

All rules together form one deterministic automaton (see ``automaton``). A
state that accepts a rule gives the place where a match has begun to be
complete; a backward automaton of the rule leads from there to its first byte
and a forward one to its last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.arrow import kind_of, map_columns
from bourse.llm.automaton import Automaton, backwards, compile_automaton, syntax_tree


@dataclass(frozen=True)
class Rule:
    """A secret is ``head`` followed by a ``body`` of ``least`` characters or
    more. Matches are leftmost, longest and apart from each other. ``sign``
    is what a match's beginning looks like once it may end; by default the
    rule with one last character. A longer one spares common short matches."""

    kind: str
    head: str
    body: str
    least: int
    any_case: bool = False
    sign: str = ""


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 6, True),
    Rule("access", "", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "", "[0-9a-f]+", 24, sign="[0-9a-f]{24}"),
    Rule("private_key", "", r"-----BEGIN\x20[A-Z\x20]*PRIVATE\x20KEY-----", 1),
    Rule("code_host", "", "gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("chat_app", "", "xox[abeprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)


class Scanner:
    """The compiled automata of a set of rules."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        trees = [syntax_tree(r.head + r.body, r.any_case) for r in rules]
        signs = [syntax_tree(r.sign or (r.head + r.body).removesuffix("+"), r.any_case) for r in rules]
        self.all: Automaton = compile_automaton(signs, anywhere=True)
        self.forward = [compile_automaton([t], anywhere=False) for t in trees]
        self.backward = [compile_automaton([backwards(t)], anywhere=False) for t in trees]
        self.heads = [compile_automaton([syntax_tree(r.head, r.any_case)], anywhere=False) if r.head else None for r in rules]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, end, rule) in bytes, by start and then by rule."""
        steps, accepting, accepts = self.all.steps, self.all.accepting, self.all.accepts
        state, found, done = 0, [], [0] * len(self.rules)
        for i, byte in enumerate(data):
            state = steps[state + byte]
            if state >= accepting:
                for k in accepts[state]:
                    if i < done[k]:
                        continue
                    length = self.backward[k].longest(data[done[k] : i + 1][::-1], 0)
                    if length < 0:  # it began within the match before
                        continue
                    start = i + 1 - length
                    done[k] = end = self.forward[k].longest(data, start)
                    body = self.heads[k].longest(data, start) if self.heads[k] else start
                    if end - body >= self.rules[k].least:
                        found.append((start, end, k))
        return sorted(found, key=lambda s: (s[0], s[2]))


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner per set of rules and worker process."""
    return Scanner(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each document's secrets: doc_id and spans, an array of (start, end,
    kind) by start and then by the order of ``rules``. Positions count code
    points; the end is exclusive. A null or empty text has none. Rows with a
    null or repeated doc_id are scanned like any other.
    """

    def scan(doc_ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(doc_ids, texts, strict=True):
            data = (text or "").encode()
            place = (lambda i: i) if len(data) == len(text or "") else (lambda i, d=data: len(d[:i].decode()))
            found = scanner(rules).spans(data)
            yield doc_id, [{"start": place(s), "end": place(e), "kind": rules[k].kind} for s, e, k in found]

    schema = f"doc_id {kind_of(docs, 'doc_id')}, spans array<struct<start: long, end: long, kind: string>>"
    return map_columns(docs, ["doc_id", "text"], schema, scan)


def redacted(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with every secret replaced by its kind in angle brackets;
    overlapping secrets are replaced together. Null stays null."""

    def redact(text: str | None) -> str | None:
        data, out, at = (text or "").encode(), [], 0
        spans = scanner(rules).spans(data)
        if not spans:
            return text
        for start, end, k in spans:
            if start >= at:
                out += [data[at:start], f"<{rules[k].kind}>".encode()]
            at = max(at, end)
        return b"".join([*out, data[at:]]).decode()

    @F.pandas_udf("string")
    def redact_all(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    return redact_all(text)
