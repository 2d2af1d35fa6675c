"""Judge urls by rules on hosts and path prefixes.

A url is expanded into every suffix of its host joined with every directory
prefix of its path. The expressions meet the rules in an equi-join on the
first 32 bits of their SHA-256 digests; the full digests then confirm a match
and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, *LETTERS), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end, or empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def expressions(host: Column, path: Column) -> Column:
    """Each suffix of the host at a dot, with each prefix of the path that
    ends in a slash."""
    labels, steps = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(
        F.when(F.size(steps) > 1, F.sequence(F.lit(1), F.size(steps) - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/")),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Every page with the rule that decides on it.

    ``rules`` has rule (a host, then a path that starts and ends with a slash,
    like ``example.net/en/``) and verdict (block or allow). A rule fits its
    host and all subdomains when the url's path starts with the rule's; the
    longest fitting rule wins, block before allow if one rule has both.
    Returns page_id, host, path, rule (null if none fits) and verdict (then
    ``default``), one row per page; rows with a null or repeated page_id or
    url are judged like any other. Null rules are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    short = lambda digest: F.substring(digest, 1, 8)
    listed = (
        rules.where("rule is not null and verdict is not null")
        .groupBy("rule")
        .agg(F.max("verdict").alias("verdict"))  # "block" sorts after "allow"
        .select("rule", "verdict", F.sha2("rule", 256).alias("rule_digest"))
        .withColumn("prefix", short(F.col("rule_digest")))
    )
    # A verdict depends on the url alone: each distinct one is expanded once.
    # The matches are dealt out evenly before they are joined back, so that
    # a url of very many pages can be split.
    judged = (
        urls.where("path != ''")
        .select("host", "path")
        .distinct()
        .select("host", "path", F.explode(expressions(F.col("host"), F.col("path"))).alias("expression"))
        .select("host", "path", F.sha2("expression", 256).alias("digest"))
        .withColumn("prefix", short(F.col("digest")))
        .join(listed, "prefix")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("best"))
        .hint("rebalance")
    )
    return urls.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
