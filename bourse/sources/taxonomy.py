"""Decoder of landed sector-taxonomy pages.

An index page lists industries (``a.industry-item`` with an ``h2`` name); a
detail page per industry lists value-chain stages (``div.industry-box-subtitle``)
with sub-industries and member companies, or, without stages, a ranking list.
Pages are parsed in Arrow batches with the standard library's HTML parser
(one small state machine per page); joining pages to their index entries and
everything after is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


ENTRY_SCHEMA = (
    "url string, kind string, industry_name string, href string, "
    "stream string, subindustry_name string, anchor string"
)


class _PageParser(HTMLParser):
    """Collects index entries and company memberships in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[tuple] = []
        self._stack: list[str] = []
        self._capture: str | None = None
        self._text: list[str] = []
        self._item_href: str | None = None
        self._stream: str | None = None
        self._sub: str | None = None
        self._rank_anchor: str | None = None
        self._rank_sub: str | None = None
        self._in_rank = False

    def _start_capture(self, what: str) -> None:
        self._capture = what
        self._text = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = set((a.get("class") or "").split())
        if tag == "a" and "industry-item" in classes:
            self._item_href = a.get("href")
        elif tag == "h2" and self._item_href is not None:
            self._start_capture("industry")
        elif tag == "div" and "industry-box-subtitle" in classes:
            self._start_capture("stream")
        elif tag == "div" and "industry-stream-sub-industry-name" in classes:
            self._start_capture("sub")
        elif tag == "a" and "industry-stream-company" in classes:
            self._start_capture("company")
        elif tag == "ul" and "industry-ranking-item" in classes:
            self._in_rank, self._rank_anchor, self._rank_sub = True, None, None
        elif self._in_rank and tag == "a":
            self._start_capture("rank_anchor")
        elif self._in_rank and tag == "li" and "industry-ranking-sub-industry" in classes:
            self._start_capture("rank_sub")
        self._stack.append(tag)

    def handle_endtag(self, tag):
        if self._stack:
            self._stack.pop()
        text = "".join(self._text)
        what = self._capture
        if what == "industry" and tag == "h2":
            self.rows.append(("index", text.strip(), self._item_href, None, None, None))
            self._capture = None
        elif what == "stream" and tag == "div":
            self._stream, self._sub, self._capture = text.strip(), None, None
        elif what == "sub" and tag == "div":
            self._sub, self._capture = text.strip(), None
        elif what == "company" and tag == "a":
            self.rows.append(("detail", None, None, self._stream, self._sub, text))
            self._capture = None
        elif what == "rank_anchor" and tag == "a":
            self._rank_anchor, self._capture = text, None
        elif what == "rank_sub" and tag == "li":
            self._rank_sub, self._capture = text.strip(), None
        if tag == "a" and self._item_href is not None and what != "industry":
            self._item_href = None
        if tag == "ul" and self._in_rank:
            if self._rank_anchor is not None:
                self.rows.append(("detail", None, None, None, self._rank_sub, self._rank_anchor))
            self._in_rank = False

    def handle_data(self, data):
        if self._capture is not None:
            self._text.append(data)


def parse_page(body: str) -> list[tuple] | None:
    """(kind, industry_name, href, stream, subindustry_name, anchor) rows of a
    page, or None if it cannot be parsed."""
    try:
        p = _PageParser()
        p.feed(body)
        p.close()
    except Exception:
        return None
    return p.rows


def page_entries(pages: DataFrame) -> DataFrame:
    """Parse (url, body) pages into entry rows; an unparsable page gives one
    row of kind 'unparsable'."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url, body in zip(pdf["url"], pdf["body"]):
                rows = parse_page(body) if isinstance(body, str) else None
                if rows is None:
                    out.append((url, "unparsable", None, None, None, None, None))
                    continue
                out.extend((url, *r) for r in rows)
            yield pd.DataFrame(
                out, columns=["url", "kind", "industry_name", "href", "stream", "subindustry_name", "anchor"]
            )

    return pages.select("url", "body").mapInPandas(run, ENTRY_SCHEMA)


def latest_pages(raw: DataFrame, feed: str) -> DataFrame:
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc())
    return raw.where(F.col("feed") == feed).withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def decode_taxonomy_pages(raw: DataFrame, source: str) -> DataFrame:
    """(source, industry_name, stream, subindustry_name, stock_id, stock_name,
    link) from the latest index page and the latest detail page per url."""
    index_page = raw.where(F.col("feed") == "taxonomy_index").orderBy(F.col("fetched_at").desc()).limit(1)
    entries = page_entries(index_page).where(F.col("kind") == "index")
    host = F.regexp_extract(F.col("url"), "^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]+)", 1)
    link = F.when(F.col("href").rlike("^[a-zA-Z][a-zA-Z0-9+.-]*://"), F.col("href")).otherwise(
        F.concat(host, F.when(F.col("href").startswith("/"), F.col("href")).otherwise(F.concat(F.lit("/"), "href")))
    )
    index = entries.select("industry_name", link.alias("link"))
    details = page_entries(latest_pages(raw, "taxonomy_detail")).where(F.col("kind") == "detail")
    details = details.select(
        F.regexp_replace("url", "\\?.*$", "").alias("link"),
        "stream",
        "subindustry_name",
        F.split("anchor", " ", 2).alias("_p"),
    )
    j = details.join(index, "link")
    return j.select(
        F.lit(source).alias("source"),
        "industry_name",
        "stream",
        "subindustry_name",
        F.col("_p").getItem(0).alias("stock_id"),
        F.try_element_at("_p", F.lit(2)).alias("stock_name"),
        "link",
    ).distinct()
