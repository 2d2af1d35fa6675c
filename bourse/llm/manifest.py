"""A hash tree over a corpus, with a proof for every document.

Leaves are digests of whole rows. A source's leaves form a tree of its own, in
which every 16 nodes in a row become one; the tops of all sources form the
tree above. A superblock is the part of a source's tree over 4096 leaves.

Two exchanges do the work. The first reduces each superblock to one node; the
few nodes above are joined level by level. The second brings a superblock's
leaves together with the outer nodes on its way up, and finishes the rest
there: the lower levels, each leaf's siblings and the root folded from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.arrow import kind_of
from bourse.session import run_dir

ARITY = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(fields: tuple[str | Column, ...]) -> Column:
    """The digest of a row: each field as its UTF-8 length and value, so no
    two rows read alike; a null is a dash."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def in_order(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """The rows with ``place``: their number, from 0, in ascending ``order``.

    Rows are written in ranges of that order, so a place is a row's number in
    its part plus the rows of all parts before. Only these sums, one for each
    part, pass through one task.
    """
    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
        .write.parquet(path)
    )
    held = rows.sparkSession.read.parquet(path)
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = held.groupBy("part").agg(F.count("*").alias("n"), F.min("row").alias("first")).select("part", (before - F.col("first")).alias("shift"))
    return held.join(F.broadcast(shifts), "part").withColumn("place", F.col("row") + F.col("shift")).drop("row", "shift")


def climb(nodes: DataFrame) -> DataFrame:
    """Reduce every tree of ``nodes`` (tree, place, n: nodes in the tree,
    node): tree, place, top, and steps, the runs on the way to the top with
    the place of the own node in each.

    A level is one grouping of the level below by runs of 16, so a tree of any
    size is spread over tasks.
    """
    most = nodes.agg(F.max("n")).first()[0] or 0
    out = nodes.select("tree", "place", F.col("node").alias("top"), F.array().cast("array<struct<run:array<string>,at:int>>").alias("steps"))
    level, width = nodes, 1
    while width < most:
        listed = F.transform(F.sort_array(F.collect_list(F.struct("place", "node"))), lambda x: x["node"])
        runs = (
            level.where("n > 1")
            .groupBy("tree", F.floor(F.col("place") / ARITY).alias("above"))
            .agg(listed.alias("run"), F.ceil(F.any_value("n") / ARITY).alias("n"))
            .withColumn("node", F.sha2(F.array_join("run", ""), 256))
        )
        step = F.struct("run", F.floor(F.col("place") / width % ARITY).cast("int").alias("at"))
        out = (
            out.withColumn("above", F.floor(F.col("place") / (width * ARITY)))
            .join(runs.select("tree", "above", "run", "node"), ["tree", "above"], "left")
            .select("tree", "place", F.coalesce("node", "top").alias("top"), F.when(F.col("run").isNull(), F.col("steps")).otherwise(F.array_append("steps", step)).alias("steps"))
        )
        level, width = runs.select("tree", F.col("above").alias("place"), "n", "node"), width * ARITY
    return out


def digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def levels(leaves: list[str], whole: int, height: int) -> list[list[str]]:
    """A superblock's nodes, level by level up to its one node, ``height``
    levels up or less if the source has few leaves (``whole``)."""
    out = [leaves]
    while whole > 1 and len(out) <= height:
        out.append([digest(out[-1][i : i + ARITY]) for i in range(0, len(out[-1]), ARITY)])
        whole = -(-whole // ARITY)
    return out


def prove_documents(docs: DataFrame, received: str = "text", height: int = 3) -> DataFrame:
    """The place of every row in the corpus's hash tree, and whether the text
    in column ``received`` still belongs there.

    Columns: doc_id, leaf, subroot (top of its source's tree), root, proof
    (digest of all siblings from the leaf to the root, left to right),
    folded_root (from the received text and these siblings) and verified.
    Sources are ordered by name, null first; leaves by doc_id, null first, and
    rows that share one by their digest. An empty table gives no rows. A
    superblock has 16 ** ``height`` leaves, which one task holds at a time.
    """
    size = ARITY**height
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "manifest")
    claimed = leaf(tuple(F.col(received) if f == "text" else f for f in FIELDS))
    rows = in_order(docs.select("doc_id", "source", leaf(FIELDS).alias("leaf"), claimed.alias("claimed")), ["source", "doc_id", "leaf"], f"{path}/leaves")

    # A source that fills many parts has one row for each, so none is hot.
    everywhere = Window.partitionBy("source")
    spans = rows.groupBy("part", "source").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    spans = spans.select(F.col("part").alias("in_part"), F.col("source").alias("of"), F.min("first").over(everywhere).alias("tree"), F.sum("n").over(everywhere).alias("n_leaves"))
    here = (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of"))
    place = F.col("place") - F.col("tree")
    inner = F.floor(place / size)
    # Superblocks that begin near each other share a group: many small sources
    # make one call, and no group holds two full ones.
    block = F.floor((F.col("tree") + inner * size) / size)
    placed = rows.join(spans, here).select(
        # As text: pandas has no whole numbers beside nulls.
        F.col("doc_id").cast("string"), "leaf", "claimed", "tree", "n_leaves", inner.alias("inner"), place.alias("place"), block.alias("block")
    )

    def reduce(group: pd.DataFrame) -> pd.DataFrame:
        tops = [
            (tree, inner, n, levels(part.sort_values("place")["leaf"].tolist(), n, height)[-1][0])
            for (tree, inner, n), part in group.groupby(["tree", "inner", "n_leaves"])
        ]
        return pd.DataFrame(tops, columns=["tree", "inner", "n_leaves", "node"])

    placed.select("block", "tree", "inner", "n_leaves", "place", "leaf").groupBy("block").applyInPandas(
        reduce, "tree long, inner long, n_leaves long, node string"
    ).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    within = climb(nodes.select("tree", F.col("inner").alias("place"), F.ceil(F.col("n_leaves") / size).alias("n"), "node"))
    tops = in_order(within.where("place = 0").select("tree", "top"), ["tree"], f"{path}/tops")
    n_trees = nodes.where("inner = 0").count()
    above = climb(tops.select(F.lit(0).alias("tree"), "place", F.lit(n_trees).alias("n"), F.col("top").alias("node")))
    ranked = tops.select("tree", F.col("place").alias("rank")).join(above.select(F.col("place").alias("rank"), F.col("top").alias("root"), F.col("steps").alias("last")), "rank")
    outer = within.join(ranked, "tree").select(
        F.floor((F.col("tree") + F.col("place") * size) / size).alias("block"),
        "tree", F.col("place").alias("inner"), F.col("top").alias("subroot"), "root", F.concat("steps", "last").alias("steps"),
    )

    def finish(key: tuple, leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        way = {(o.tree, o.inner): o for o in outer.itertuples()}
        made = [row for (tree, inner), part in leaves.groupby(["tree", "inner"]) for row in proofs(part.sort_values("place"), way[tree, inner], height)]
        return pd.DataFrame(made, columns=["doc_id", "leaf", "subroot", "root", "proof", "folded_root"])

    schema = "doc_id string, leaf string, subroot string, root string, proof string, folded_root string"
    found = placed.groupBy("block").cogroup(outer.groupBy("block")).applyInPandas(finish, schema)
    return found.withColumns({"doc_id": F.col("doc_id").cast(kind_of(docs, "doc_id")), "verified": F.col("folded_root") == F.col("root")})


def proofs(leaves: pd.DataFrame, outer, height: int) -> Iterator[tuple]:
    """Finish one superblock: each leaf's siblings, here and above, and the
    root that the received row folds to."""
    own = leaves["leaf"].tolist()
    nodes = levels(own, int(leaves["n_leaves"].iloc[0]), height)
    sides = [("".join(s["run"][: s["at"]]), "".join(s["run"][s["at"] + 1 :])) for s in outer.steps]
    rest = "".join(left + right for left, right in sides)
    for place, (doc_id, claimed) in enumerate(zip(leaves["doc_id"], leaves["claimed"], strict=True)):
        folded, siblings, i = claimed, [], place
        for level in nodes[:-1]:
            start = i - i % ARITY
            left, right = "".join(level[start:i]), "".join(level[i + 1 : start + ARITY])
            siblings += left, right
            folded, i = digest([left, folded, right]), i // ARITY
        for left, right in sides:
            folded = digest([left, folded, right])
        yield doc_id, own[place], outer.subroot, outer.root, digest([*siblings, rest]), folded
