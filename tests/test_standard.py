"""The standard deal layout, both source pipelines and the CSV extract round trip."""

from collections import Counter
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dealloom.plans import standard as ST
from dealloom.sources.sinks import write_dated_csv


def test_missing_column_is_an_error(spark):
    with pytest.raises(ValueError):
        ST.to_standard(spark.createDataFrame([(1,)], "card_name int"))


def test_feed_deals_have_38_typed_columns(spark, sf001):
    deals = ST.feed_record_standard_deals(spark, sf001)
    assert [(f.name, f.dataType.simpleString()) for f in deals.schema.fields] == \
        [(f.name, f.dataType.simpleString()) for f in ST.STANDARD_SCHEMA.fields]
    rows = deals.collect()
    assert len(rows) > 0 and all(r.country == "SGP" for r in rows)
    assert all(r.card_name.split("_")[1] in ("visa", "master", "amex", "unionpay", "all") for r in rows)


def test_listing_deals_follow_the_page_fixture(spark):
    from test_sources import pages
    venues = spark.createDataFrame([("T1 PUBLIC", "Terminal 1 Singapore 819642", 1.36, 103.99)],
                                   "zone string, address string, latitude double, longitude double")
    cats = spark.createDataFrame([("std", "drink & dine", 1, ["lunch"], ["restaurant"]),
                                  ("cc", "Dining", 1, ["lunch"], ["restaurant"])],
                                 "scheme string, category string, category_rank int, keywords array<string>, "
                                 "place_types array<string>")
    regions = spark.createDataFrame([(81, 17, "Changi", "Changi", "East")],
                                    "postal_sector int, postal_district int, postal_district_name string, "
                                    "general_location string, suggested_area string")
    from dealloom.plans.page_jobs import raw_listings
    deals = ST.to_standard(ST.listing_deals(raw_listings(pages(spark)), venues, cats, regions))
    rows = {(r.merchant_name, r.address): r for r in deals.collect()}
    blue = [r for (m, _), r in rows.items() if m == "Blue & Cafe"]
    assert len(blue) == 2
    located = [r for r in blue if r.latitude is not None][0]
    assert str(located.start) == "2019-10-01" and str(located.end) == "2019-12-31"
    assert located.issuer_exclusivity == "master" and located.promotion_analytic == "1-for-1 lunch"
    assert located.std_category == "drink & dine" and located.flag == 1 and located.area == "East"


def test_csv_extract_round_trip(spark, sf001):
    deals = ST.feed_record_standard_deals(spark, sf001).limit(50)
    root = os.path.join(tempfile.mkdtemp(prefix="dealloom-csv-"), "extracts")
    path = write_dated_csv(deals, root, "2021-04-01", "feed")
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
    assert back.count() == 50 and back.columns == [f.name for f in ST.STANDARD_SCHEMA.fields]


def test_extract_files_round_trip_exactly(spark, sf001):
    def key(r):
        return tuple(tuple(v) if isinstance(v, list) else v for v in r)

    cols = [f.name for f in ST.STANDARD_SCHEMA.fields]
    back = ST.extract_files(spark, sf001)
    assert back.schema[cols[0]].dataType == ST.STANDARD_SCHEMA[cols[0]].dataType
    assert [back.schema[c].dataType for c in cols] == [f.dataType for f in ST.STANDARD_SCHEMA.fields]
    want = Counter(key(r) for r in ST.standard_schema(spark, sf001).collect())
    got = Counter(key(r) for r in back.select(*cols).collect())
    assert sum(want.values()) > 0 and got == want

