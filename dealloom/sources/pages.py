"""Fetched airport pages: listing offer cards, detail text blocks and page text.

HTML parsing is the one step Spark's built-in functions cannot express, so it
runs as ``mapInPandas`` over Arrow batches of pages, one page at a time inside
each task. The Python side only pulls raw text and attributes out of the
markup; white-space clean-up, URL cutting, numbering and roll-ups are Spark
expressions on its output.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealloom.functions import html_parse
from dealloom.functions.text import collapse_ws, empty_to_null

LISTING_MARK = "/offers?page="

# The Python steps pass each page's id, url and fetch time through with their
# output, so nothing has to be joined back to the pages afterwards.
OFFER_SCHEMA = ("page_id long, url string, fetched_at timestamp, offer_pos int, merchant string, "
                "zone string, promotion string, img_src string, data_url string")
BLOCK_SCHEMA = ("page_id long, url string, fetched_at timestamp, texts array<string>, "
                "first_items array<string>")
TEXT_SCHEMA = "page_id long, url string, text string"
PAGE_KEYS = ["page_id", "url", "fetched_at"]


def listing_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("url").contains(LISTING_MARK))


def detail_pages(pages: DataFrame) -> DataFrame:
    return pages.where(~F.col("url").contains(LISTING_MARK))


def _offers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, url, fetched_at, html in zip(batch["page_id"], batch["url"], batch["fetched_at"],
                                                  batch["html"]):
            for pos, card in enumerate(html_parse.offer_cards(html), start=1):
                rows.append({"page_id": page_id, "url": url, "fetched_at": fetched_at, "offer_pos": pos,
                             **card})
        yield pd.DataFrame(rows, columns=["page_id", "url", "fetched_at", "offer_pos", "merchant", "zone",
                                          "promotion", "img_src", "data_url"])


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, firsts = [], []
        for html in batch["html"]:
            t, f = html_parse.text_blocks(html)
            texts.append(t)
            firsts.append(f)
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                            "fetched_at": batch["fetched_at"], "texts": texts, "first_items": firsts})


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                            "text": [html_parse.page_text(h) for h in batch["html"]]})


def page_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): all text nodes of each page, script text included."""
    return pages.select("page_id", "url", "html").mapInPandas(_texts, TEXT_SCHEMA)


def offers(pages: DataFrame) -> DataFrame:
    """One row per offer card of the listing pages, cleaned and numbered from 1."""
    listings = listing_pages(pages)
    raw = listings.select(*PAGE_KEYS, "html").mapInPandas(_offers, OFFER_SCHEMA)
    host = F.regexp_extract(F.col("url"), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    src = empty_to_null(F.col("img_src"))
    return (raw
            .select("page_id", "offer_pos",
                    empty_to_null(collapse_ws(F.col("merchant"))).alias("merchant"),
                    empty_to_null(collapse_ws(F.col("zone"))).alias("zone"),
                    empty_to_null(collapse_ws(F.col("promotion"))).alias("promotion"),
                    F.when(src.isNotNull(), F.concat(host, src)).alias("image"),
                    F.substring_index(F.col("data_url"), "#", 1).alias("detail_url"),
                    F.col("url").alias("listing_url"), "fetched_at"))


def page_blocks(pages: DataFrame) -> DataFrame:
    """One row per detail page: (page_id, url, fetched_at, texts, first_items)."""
    details = detail_pages(pages)
    return details.select(*PAGE_KEYS, "html").mapInPandas(_blocks, BLOCK_SCHEMA)


def blocks(pages: DataFrame) -> DataFrame:
    """One row per text block of each detail page, numbered from 1."""
    per_page = page_blocks(pages)
    exploded = per_page.select("page_id", "url", F.posexplode(F.arrays_zip("texts", "first_items"))
                               .alias("_pos", "b"))
    return exploded.select("page_id", "url", (F.col("_pos") + 1).cast("int").alias("block_pos"),
                           collapse_ws(F.col("b.texts")).alias("text"),
                           F.col("b.first_items").alias("first_item"))


TERMS_SEPARATOR = "\n - "


def terms(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Each detail page's blocks rolled into (terms, dates, n_blocks), in-row with no shuffle.

    With ``keep_empty`` pages without blocks stay, with NULL terms and dates.
    """
    per_page = page_blocks(pages)
    if not keep_empty:
        per_page = per_page.where(F.size("texts") > 0)
    joined = F.array_join(F.transform("texts", lambda t: collapse_ws(t)), TERMS_SEPARATOR)
    n = F.size("texts")
    return per_page.select(
        "page_id", "url", "fetched_at",
        F.when(n > 0, joined).alias("terms"),
        F.get(F.col("first_items"), 0).alias("dates"),
        n.cast("int").alias("n_blocks"))
