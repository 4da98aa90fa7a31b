"""Column functions on hand-worked cases, including odd and missing values."""

import datetime as dt

from pyspark.sql import functions as F

from column_frames import values
from dealloom.functions import captions as C
from dealloom.functions import dates as D
from dealloom.functions import images as I
from dealloom.functions import text as T


def run(spark, items, fn):
    return [r[0] for r in values(spark, items).select(fn(F.col("x"))).collect()]


def test_standardize_date_formats(spark):
    texts = ["2019-10-05 08:30:00", "10/5/2019", "5-October-19", "5-Oct-19", "5/10/19",
             "October 5, 2019", "5 Oct 2019", "5 Oct 19", "5 October 2019", "2019-10-05", " 5  Oct  2019 "]
    assert run(spark, texts, D.standardize_date) == [dt.date(2019, 10, 5)] * len(texts)


def test_standardize_date_rejects_and_pivot(spark):
    got = run(spark, ["25/12/2019", "1 Sept 2019", "31 Feb 2019", "", None, "soon", "1-Jan-68", "1-Jan-69"],
              D.standardize_date)
    assert got == [None] * 6 + [dt.date(2068, 1, 1), dt.date(1969, 1, 1)]


def test_validity_window(spark):
    df = spark.createDataFrame([
        ("Valid till 31 December 2019",), ("From 1 Oct 2019 to 31 Dec 2019",),
        ("The stay period ends 31 Dec 2019",), ("1 Jan 2020, 2 Jan 2020 and 3 Jan 2020",), (None,),
        ("Until 31 Foo 2019",)], "terms string")
    start, end = D.validity_window(F.lit("10/1/2019"), F.lit("30-Nov-19"), F.col("terms"))
    got = [tuple(r) for r in df.select(start, end).collect()]
    feed = (dt.date(2019, 10, 1), dt.date(2019, 11, 30))
    assert got == [(None, dt.date(2019, 12, 31)), (dt.date(2019, 10, 1), dt.date(2019, 12, 31)), feed, feed,
                   feed, (None, None)]


def test_validity_sentence(spark):
    df = values(spark, ["Valid from 1 Oct to 31 Dec2019", "Valid from 1 Nov to 31 Jan 2020",
                        "Valid from 3 Jan to 7 Feb2019Â", "Valid from 1 Oct to 31 Dec 2019 only",
                        "no dates", None, "Valid from 30 Feb to 1 Mar 2020"])
    start, end = D.validity_sentence(F.col("x"))
    got = [tuple(r) for r in df.select(start, end).collect()]
    assert got == [(dt.date(2019, 10, 1), dt.date(2019, 12, 31)), (dt.date(2019, 11, 1), dt.date(2020, 1, 31)),
                   (dt.date(2019, 1, 3), dt.date(2019, 2, 7)), (dt.date(2019, 10, 1), dt.date(2019, 12, 31)),
                   (None, None), (None, None), (None, None)]


def test_promo_codes(spark):
    got = run(spark, ["Use promo code: save10 today", "Promo Code (AB12).", "promo code: AB",
                      "Promo code: AAA1\nPromo code: BBB2", "Enter promo code", "No promo code required",
                      None, "PROMO CODE : x1y2z3"], T.promo_codes)
    assert got == ["SAVE10", "AB12.", None, "AAA1 BBB2", None, "REQUIRED", None, "X1Y2Z3"]


def test_party_size(spark):
    texts = ["Max of 4 pax", "Min. 2 pax", "Terminal 2 public", "Minimum of 2 pax", "min 12 persons", None]
    assert run(spark, texts, lambda c: T.pax(c, "min")) == [None, None, 2, 2, 12, None]
    assert run(spark, texts, lambda c: T.pax(c, "max")) == [4, None, None, None, None, None]


def test_phone_numbers(spark):
    got = run(spark, ["Tel 6000 0001 or 6000-0002.", "60000001", "123456789", "6000 0001", None],
              T.phone_numbers)
    assert got == ["6000 0001/6000-0002", None, None, "6000 0001", None]


def test_phone_numbers_chains_match_their_sql(spark):
    import duckdb
    import pandas as pd

    from dealloom.plans.feed_fields import PHONE_NUMBERS_SQL
    # Numbers that share a group: a left-to-right scan takes every other pair.
    texts = ["1234-5678-9012-3456", "12345-6789 1234 5678", "1111/2222/3333", "1234\n5678 99990000",
             "a1234b5678c", "", None, "６０００ ０００１"]
    ours = run(spark, texts, T.phone_numbers)
    assert ours[:3] == ["1234-5678/9012-3456", "6789 1234", "1111/2222"]
    con = duckdb.connect()
    frame = pd.DataFrame({"promo_id": list(range(len(texts))), "telephone": texts})
    con.register("feed_records", frame)
    theirs = dict(con.execute(PHONE_NUMBERS_SQL).fetchall())
    assert ours == [theirs[i] for i in range(len(texts))]


def test_issuer_exclusivity(spark):
    got = run(spark, ["Visa or Mastercard", "Master card, Mastercard, Visa", "AMEX only",
                      "American Express and UnionPay", None], T.issuer_exclusivity)
    assert got == ["visa", "master", "all", "amex", "all"]


def test_postal_extract(spark):
    got = run(spark, ["1 Elm Rd Singapore 238801 (L2)", "Singapore 1 Singapore  018956 ", "no", None,
                      "Ends Singapore"], T.postal_extract)
    assert got == ["238801 (L2)", "018956", None, None, None]


def test_clean_text_and_tags(spark):
    got = run(spark, ["<p> Valid &amp; ok </p><br>&nbsp;*# x S&dollar;5 &lt;b&gt;", None], T.clean_text)
    assert got == ["Valid   ok      x S$5 <b>", None]
    assert run(spark, ["a<b>c</b>d", "a<x\ny>b", None], T.remove_tags) == ["a c d", "a<x\ny>b", None]


def test_merchant_key_and_keyword(spark):
    assert run(spark, ["Blue  Cafe", "A\tB", None], T.merchant_key) == ["bluecafe", "a\tb", None]
    assert run(spark, ["Tom &amp; Jerry <b>Cafe</b>", "&amp;lt;"], T.search_keyword) == \
        ["tom%20&%20jerry%20cafe", "&lt;"]


def test_lookup_triage(spark):
    df = spark.createDataFrame([(None, True), ("", False), (None, None), ("Valid at all Outlets", False),
                                ("1 Elm Rd", False)], "address string, online boolean")
    api, outlet = T.lookup_triage(F.col("address"), F.col("online"))
    got = [tuple(r) for r in df.select(api, outlet).collect()]
    assert got == [(False, None), (True, None), (None, None), (True, "valid at all outlets"), (False, None)]


def test_captions(spark):
    assert run(spark, ["1 for 1 lunch", "Buy 1 get 1 free x", None], C.one_for_one) == \
        ["1-for-1 lunch", "1-for-1 x", None]
    assert run(spark, ["50SGD or 20SGD", "SGD5"], C.currency) == ["S$50 or S$20", "S$5"]
    assert run(spark, ["1 dines free with 3 paying guests", "x 2 dines free with every 65 paying adults y",
                       "plain", None], C.dining) == [" pay 3 dine 4", "x  pay 65 dine 67 y", "plain", None]
    assert run(spark, ["Bills above S$100", "S$1 off every spend of S$30", "above S$"], C.thresholds) == \
        ["Bills minimum S$100", "S$1 off every S$30 spend", "above S$"]
    assert run(spark, ["10% with no min. spend...", "late check-... min."], C.phrases) == \
        ["10% ", "late check-out minimum"]


def test_images(spark):
    got = run(spark, ["https://example.com/a.jpg?v=2", "https://x/b.JPG\\thumb?w=200", "https://x/c.png", None],
              lambda c: I.image_path(c, "feed", "2021-04-01"))
    assert got == ["images/feed/2021-04-01/a.jpg", "images/feed/2021-04-01/b.JPG", "images/feed/2021-04-01/c.png",
                   None]
    got = run(spark, ["https://x/a.png?x.jpg", "https://x/a", None],
              lambda c: I.image_path_named(c, "f/", F.lit("7")))
    assert got == ["f/7.png", "f/7.jpg", None]
    df = spark.createDataFrame([("a.jpg", "b.jpg"), ("", "b.jpg"), (None, ""), ("", None)], "s string, h string")
    assert [r[0] for r in df.select(I.image_url("B/", F.col("s"), F.col("h"))).collect()] == \
        ["B/a.jpg", "B/b.jpg", None, None]
