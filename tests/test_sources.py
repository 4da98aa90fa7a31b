"""Payload splitting, streaming restart and HTML page extraction."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from dealloom.sources import pages as PG

PAYLOAD_SCHEMA = "payload_id long, bank string, url string, fetched_at timestamp, body string"


def payloads(spark):
    # Made-up feed bodies: BOM, CRLF, a record over two lines, a stray comma, blank tail.
    rows = [
        (1, "dbs", "u", dt.datetime(2020, 1, 1),
         "﻿Id,Merchant,Terms,Address\r\n1,A,t1,x\r\n2,B,multi\nline,y\n3,C,t,z,extra\n4,D,,w\n\n"),
        (2, "dbs", "u", dt.datetime(2020, 1, 2), ""),
        (3, "uob", "u", dt.datetime(2019, 1, 1), "Id,Merchant,Terms,Address\n"),
        (4, "uob", "u", dt.datetime(2019, 1, 1), "Id,Merchant,Terms,Address\n9,Z,last,q"),
    ]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


LISTING = """<html><head><script>var t = "</p><h3>";</script></head><body>
<!-- <a class="tingle ajax" data-url="x"><h3>Ghost</h3></a> -->
<a class="tingle ajax" data-url="https://example.com/offer/1#terms">
  <figure><img src="/img/1.jpg"></figure>
  <p>T1 PUBLIC AND TRANSIT</p><h3>Blue &amp; Cafe</h3><p>1 for 1
  lunch</p>
</a>
<a class="ajax tingle extra" data-url="https://example.com/offer/2"><figure><img src=""></figure><h3> Red </h3><p>JEWEL<p>x
</a></body></html>"""

DETAIL = """<div class="cmp-text"><ul><li>Valid from 1 Oct to 31 Dec 2019 only</li></ul></div>
<script>document.write('<div class="cmp-text"><li>fake</li></div>')</script>
<div class="cmp-text"><ul><li>Pay with Mastercard</li><li>More</li></ul></div><div class="cmp-text">No list</div>"""


def pages(spark):
    # Made-up pages in the shape of the offer site.
    return spark.createDataFrame([
        (10, "https://example.com/offers?page=1", dt.datetime(2020, 1, 1), LISTING),
        (11, "https://example.com/offer/1", dt.datetime(2020, 1, 1), DETAIL),
        (12, "https://example.com/offer/1", dt.datetime(2019, 1, 1), "<div class='cmp-text'>old</div>"),
    ], "page_id long, url string, fetched_at timestamp, html string")


def test_offers(spark):
    got = [tuple(r) for r in PG.offers(pages(spark)).select(
        "offer_pos", "merchant", "zone", "promotion", "image", "detail_url").orderBy("offer_pos").collect()]
    assert got == [(1, "Blue & Cafe", "T1 PUBLIC AND TRANSIT", "1 for 1 lunch", "https://example.com/img/1.jpg",
                    "https://example.com/offer/1"),
                   (2, "Red", "JEWEL", "x", None, "https://example.com/offer/2")]


def test_blocks_and_terms(spark):
    blocks = [tuple(r) for r in PG.blocks(pages(spark)).where("page_id = 11")
              .select("block_pos", "text", "first_item").orderBy("block_pos").collect()]
    assert blocks == [(1, "Valid from 1 Oct to 31 Dec 2019 only", "Valid from 1 Oct to 31 Dec 2019 only"),
                      (2, "Pay with MastercardMore", "Pay with Mastercard"), (3, "No list", None)]
    t = PG.terms(pages(spark)).where("page_id = 11").first()
    assert t.terms == "Valid from 1 Oct to 31 Dec 2019 only\n - Pay with MastercardMore\n - No list"
    assert t.n_blocks == 3 and t.dates.startswith("Valid from 1 Oct")


def test_raw_listings_take_latest_detail(spark):
    from dealloom.plans.page_jobs import raw_listings
    got = {r.offer_pos: (r.terms, r.dates) for r in raw_listings(pages(spark)).collect()}
    assert got[1][0].startswith("Valid from 1 Oct") and got[2] == (None, None)


def test_page_text_keeps_script_and_drops_comments(spark):
    text = PG.page_text(pages(spark)).where("page_id = 10").first().text
    assert '</p><h3>' in text and "Ghost" not in text and "Blue & Cafe" in text


def test_zone_less_times_read_as_utc_instants(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from dealloom.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="dealloom-times-")
    # A landed table whose times carry no zone, as the landing jobs write them.
    table = pa.table({"promo_id": pa.array([1, 2], pa.int64()),
                      "landed_at": pa.array([dt.datetime(2020, 3, 1, 23, 30), None], pa.timestamp("us"))})
    pq.write_table(table, os.path.join(root, "feed_records.parquet"))
    df = read_table(spark, root, "feed_records")
    assert df.schema["landed_at"].dataType.simpleString() == "timestamp"
    got = sorted(df.select("promo_id", F.date_format("landed_at", "yyyy-MM-dd HH:mm").alias("t"),
                           F.to_date("landed_at").alias("d")).collect())
    assert [(r.promo_id, r.t, r.d) for r in got] == [(1, "2020-03-01 23:30", dt.date(2020, 3, 1)),
                                                     (2, None, None)]


def test_dimension_csv(spark):
    from dealloom.sources.tables import read_dimension_csv

    folder = tempfile.mkdtemp(prefix="dealloom-csv-")
    # Made-up dimension files: BOM, quoted commas, empty cells, non-ASCII marks.
    with open(os.path.join(folder, "regions.csv"), "w", encoding="utf-8") as f:
        f.write('﻿postal_sector,postal_district,postal_district_name,general_location,suggested_area\n'
                '1,1,City,"Raffles Place, Cecil, Marina",South\n'
                '74,,Nowhere,,\n')
    with open(os.path.join(folder, "cards.csv"), "w", encoding="utf-8") as f:
        f.write('﻿card_type,Issuer,bank,ccbuddy_card_name,singsaver_card_name,card_name,deal_handler\n'
                'Credit,AMEX,DBS,Altitude Card®,,"Altitude, Black",dbs_amex\n')
    regions = read_dimension_csv(spark, os.path.join(folder, "regions.csv"), "regions").collect()
    assert [tuple(r) for r in regions] == [(1, 1, "City", "Raffles Place, Cecil, Marina", "South"),
                                           (74, None, "Nowhere", None, None)]
    cards = read_dimension_csv(spark, os.path.join(folder, "cards.csv"), "cards").collect()
    assert [tuple(r) for r in cards] == [("Credit", "AMEX", "DBS", "Altitude Card®", None, "Altitude, Black",
                                          "dbs_amex")]
