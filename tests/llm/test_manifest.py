"""The hash tree against one built by plain loops."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bourse.llm import manifest

ORDER = lambda value: (value is not None, value.encode() if isinstance(value, str) else value or 0)


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(row: tuple) -> str:
    return digest(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list, list]]]]:
    """The top, and for each leaf the siblings before and after it by level."""
    way = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            start = i // 16 * 16
            way[leaf].append((nodes[start:i], nodes[i + 1 : start + 16]))
        nodes, at = [digest(nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], way


def expected(rows: list[tuple]) -> list[tuple]:
    """doc_id, leaf, subroot, root, proof and folded root of (doc_id, source,
    lang, n_chars, text, received) rows."""
    sources = sorted({r[1] for r in rows}, key=ORDER)
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (ORDER(r[0]), row_digest(r[:5]))) for s in sources]
    trees = [tree([row_digest(r[:5]) for r in g]) for g in groups]
    root, above = tree([top for top, _ in trees])
    out = []
    for group, (top, ways), last in zip(groups, trees, above, strict=True):
        for row, way in zip(group, ways, strict=True):
            folded = row_digest((*row[:4], row[5]))
            for left, right in way + last:
                folded = digest([*left, folded, *right])
            proof = digest([x for left, right in way + last for x in left + right])
            out.append((row[0], row_digest(row[:5]), top, root, proof, folded))
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, place long, tree string, block int"


@pytest.mark.parametrize("height", [1, 3])
def test_every_proof(spark, height):
    pick = random.Random(3)
    sources = [None, "", "é", "b", "B", "one"] + [f"s{i}" for i in range(15)]
    rows = [(i, "hot" if i % 2 else pick.choice(sources), pick.choice(["en", None]), i, f"Text {i} é" * (i % 3), None) for i in range(700)]
    rows += [(10**17 + 1, None, None, None, None, None), (None, "b", None, 1, "x", None), (None, "b", None, 1, "x", None), (5, "b", None, 1, "again", None), (9999, "alone", "en", 1, "", None)]
    rows = [(*r[:5], r[4].lower() if r[4] and i % 5 == 0 else r[4]) for i, r in enumerate(rows)]
    docs = spark.createDataFrame([(*r, 0, "x", 1) for r in rows], SCHEMA).repartition(7)
    found = manifest.prove_documents(docs, "received", height).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in found))) == sorted(map(str, expected(rows)))
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    assert 0 < sum(not r.verified for r in found) < len(found)


def test_one_row_and_none(spark, no_docs):
    assert manifest.prove_documents(no_docs).count() == 0
    only = spark.createDataFrame([(1, "a", "en", 1, "x", "x", 0, "", 0)], SCHEMA)
    found = manifest.prove_documents(only).first()
    leaf = row_digest((1, "a", "en", 1, "x"))
    assert tuple(found) == (1, leaf, leaf, leaf, digest([]), leaf, True)


def test_a_tree_wider_than_a_superblock(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(None).cast("string").alias("lang"), "id", F.lit(1).cast("long").alias("n_chars"), F.lit("x").alias("text"))
    found = manifest.prove_documents(docs).collect()
    rows = [(i, "a", None, 1, "x", "x") for i in range(9000)]
    assert sorted(tuple(r)[:6] for r in found) == sorted(expected(rows))
