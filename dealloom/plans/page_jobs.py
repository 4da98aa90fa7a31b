"""Jobs over landed feed payloads and fetched airport pages.

Payload and page parsing are per-row and need no shuffle. The only shuffle is
matching offers to their detail pages by URL, where the detail side is first
reduced to its latest fetch per URL (small rows, no HTML).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealloom.functions import dates as D
from dealloom.operators import geo as G
from dealloom.operators.outlets import expand_zones
from dealloom.session import run_folder
from dealloom.sources import feed_payloads as FP
from dealloom.sources import pages as PG
from dealloom.sources.sinks import write_raw_snapshot, write_table
from dealloom.sources.tables import read_dimension, read_table

RUN_DATE = "2021-04-01"


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_payloads")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_pages")


def feed_records_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each landed payload split into records and named fields."""
    return FP.parsed_records(_payloads(spark, root))


def feed_record_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records whose field count differs from their payload's header, kept for review.

    The rejects are written to a quarantine table in a fresh folder under the
    checkpoint root and read back from it.
    """
    path = write_table(FP.rejects(_payloads(spark, root)), f"{run_folder(spark, 'feed-quarantine')}/rejects")
    return spark.read.parquet(path)


# Payload splitting stated in SQL: lines are numbered, every line that starts
# with digits and a comma opens a record, and a running count of such lines
# gives each line its record (0 is the header).
_PAYLOAD_UWS = r"[\s\x{0B}\x{85}\p{Z}]"
_SPLIT_RECORDS_SQL = f"""
b AS (SELECT payload_id, string_split(replace(regexp_replace(body, '^\\x{{FEFF}}', ''),
                                               chr(13) || chr(10), chr(10)), chr(10)) AS lines
      FROM feed_payloads),
l AS (SELECT payload_id, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS ln FROM b),
m AS (SELECT *, sum(CASE WHEN regexp_matches(line, '^[0-9]+,') THEN 1 ELSE 0 END)
                  OVER (PARTITION BY payload_id ORDER BY ln) AS rec
      FROM l),
g AS (SELECT payload_id, rec,
             regexp_replace(string_agg(line, chr(10) ORDER BY ln), '^{_PAYLOAD_UWS}+|{_PAYLOAD_UWS}+$', '', 'g') AS txt
      FROM m GROUP BY payload_id, rec),
h AS (SELECT payload_id,
             list_transform(string_split(txt, ','),
                            lambda x: regexp_replace(x, '^{_PAYLOAD_UWS}+|{_PAYLOAD_UWS}+$', '', 'g')) AS header
      FROM g WHERE rec = 0),
r AS (SELECT g.payload_id, CAST(g.rec AS INTEGER) AS record_no, g.txt AS raw, string_split(g.txt, ',') AS fields,
             coalesce(h.header, ['']) AS header
      FROM g LEFT JOIN h ON h.payload_id = g.payload_id WHERE g.rec > 0),
s AS (SELECT *, CAST(len(fields) AS INTEGER) AS n_fields, CAST(len(header) AS INTEGER) AS header_fields,
             len(fields) = len(header) AS valid
      FROM r)
"""


def _field_sql(name: str) -> str:
    idx = f"coalesce(list_position(header, '{name}'), 0)"
    return f"CASE WHEN valid AND {idx} > 0 THEN nullif(fields[{idx}], '') END"


FEED_RECORDS_PARSE_SQL = f"""
WITH {_SPLIT_RECORDS_SQL}
SELECT payload_id, record_no, TRY_CAST(fields[1] AS BIGINT) AS record_id, n_fields, valid,
       {_field_sql('Merchant')} AS merchant, {_field_sql('Terms')} AS terms, {_field_sql('Address')} AS address
FROM s
"""

FEED_STREAM_INGEST_SQL = f"""
WITH {_SPLIT_RECORDS_SQL}
SELECT payload_id, record_no, TRY_CAST(fields[1] AS BIGINT) AS record_id, n_fields, valid FROM s
"""

FEED_RECORD_REJECTS_SQL = f"""
WITH {_SPLIT_RECORDS_SQL}
SELECT payload_id, record_no, header_fields, n_fields, raw FROM s WHERE NOT valid
"""

def html_text(spark: SparkSession, root: str) -> DataFrame:
    """All text of every fetched page, script text included, space-joined."""
    return PG.page_text(_pages(spark, root))


def listing_offers(spark: SparkSession, root: str) -> DataFrame:
    """One row per offer card on the listing pages."""
    return PG.offers(_pages(spark, root)).select(
        "page_id", "offer_pos", "merchant", "zone", "promotion", "image", "detail_url")


def detail_blocks(spark: SparkSession, root: str) -> DataFrame:
    """One row per text block of each detail page, with its first list item."""
    return PG.blocks(_pages(spark, root))


def detail_terms(spark: SparkSession, root: str) -> DataFrame:
    """Each detail page's blocks rolled up into terms and its validity sentence."""
    return PG.terms(_pages(spark, root)).select("page_id", "url", "terms", "dates", "n_blocks")


def latest_details(pages: DataFrame) -> DataFrame:
    """Per detail URL, the terms of its latest fetch (then greatest page_id)."""
    t = PG.terms(pages, keep_empty=True)
    best = F.max_by(F.struct("terms", "dates"), F.struct("fetched_at", "page_id"))
    return t.groupBy("url").agg(best.alias("d")).select(
        F.col("url").alias("_detail_url"), F.col("d.terms").alias("terms"), F.col("d.dates").alias("dates"))


def raw_listings(pages: DataFrame) -> DataFrame:
    """Listing offers with terms and validity text from their detail pages."""
    offers = PG.offers(pages)
    joined = offers.join(latest_details(pages), F.col("detail_url") == F.col("_detail_url"), "left")
    return joined.select(F.col("page_id").alias("listing_page_id"), "offer_pos", "merchant", "zone",
                         "promotion", "image", "detail_url", "terms", "dates")


def raw_listing_snapshot(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Raw six-column listing rows, written as a snapshot stamped yyyyMMdd and read back."""
    rows = raw_listings(_pages(spark, root))
    folder = run_folder(spark, "raw-listings")
    path = write_raw_snapshot(rows, folder, run_date)
    return spark.read.parquet(path)


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return expand_zones(PG.offers(_pages(spark, root)).select("page_id", "offer_pos", "zone"))


def zone_expand(spark: SparkSession, root: str) -> DataFrame:
    """One row per offer and zone; two-area zones become two rows."""
    return _zones(spark, root).select("page_id", "offer_pos", "zone_pos", "zone")


def venue_join(spark: SparkSession, root: str) -> DataFrame:
    """Expanded offer zones with their venue's address and coordinates."""
    venues = read_dimension(spark, root, "venues")
    return G.join_venues(_zones(spark, root), venues).select(
        "page_id", "offer_pos", "zone_pos", "zone", "address", "latitude", "longitude")


def listing_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Offers per expanded zone and whether its venue is known."""
    return venue_join(spark, root).groupBy("zone").agg(
        F.count("*").alias("offers"), F.max(F.col("latitude").isNotNull()).alias("located"))


def validity_sentence(spark: SparkSession, root: str) -> DataFrame:
    """Start and end dates read from each detail page's validity sentence."""
    t = PG.terms(_pages(spark, root))
    start, end = D.validity_sentence(F.col("dates"))
    return t.select("page_id", start.alias("start"), end.alias("end"))


def feed_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Feed payloads ingested as a stream into records, with checkpointed progress.

    The landed payload table is the stream's source; output and checkpoints go
    to a fresh folder under the session's checkpoint root.
    """
    from dealloom.sources.tables import table_path
    from dealloom.streaming.feed_ingest import read_records, run_until_caught_up

    folder = run_folder(spark, "feed-ingest")
    run_until_caught_up(spark, table_path(root, "feed_payloads"), f"{folder}/out", f"{folder}/ckpt")
    return read_records(spark, f"{folder}/out")
