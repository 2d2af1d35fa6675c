"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.session import run_dir


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the component is
    the smallest node reachable.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Paths
    shrink by about half each time, no step sees a node's neighbours together,
    and each round is written to the shared folder, which cuts the lineage.
    """
    spark, path, done = edges.sparkSession, run_dir(edges.sparkSession, "components"), None

    def handed(both: DataFrame, larger: bool) -> DataFrame:
        """Link what lies on one side of a node to the least it knows."""
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")).hint("rebalance")
        links = both.join(least, "a")
        if larger:
            return links.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return links.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))

    links = edges.where("a != b").select("a", "b")
    for step in count():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        after = handed(handed(both, True), False).where("a != b").distinct()
        after.write.parquet(f"{path}/{step}")
        links = spark.read.parquet(f"{path}/{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == done:
            break
        done = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
