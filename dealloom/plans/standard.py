"""The standard deal table and the two source pipelines that fill it.

Both sources end in the same 38 typed columns, one row per promotion and
outlet (feed) or per offer and zone (airport listings). Every step is a
column expression or a join against a small fixed dimension, so a feed
standardises in one pass over its records with no shuffle besides the tiny
rule lookup; listings shuffle once, to match offers to their detail pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

from dealloom.functions import captions as C
from dealloom.functions import dates as D
from dealloom.functions import images as I
from dealloom.functions import text as T
from dealloom.operators import classify as K
from dealloom.operators import geo as G
from dealloom.operators.outlets import expand_zones, explode_outlets
from dealloom.operators.promotions import row_fingerprint
from dealloom.plans.page_jobs import raw_listings
from dealloom.session import run_folder
from dealloom.sources import feed_payloads as FP
from dealloom.sources.sinks import read_dated_csv, write_dated_csv
from dealloom.sources.tables import read_dimension, read_table

S, I32, F64, B, DT = StringType(), IntegerType(), DoubleType(), BooleanType(), DateType()

STANDARD_SCHEMA = StructType([
    StructField("card_name", S), StructField("category", S), StructField("subcategory", S),
    StructField("cc_buddy_category", S), StructField("std_category", S),
    StructField("merchant_name", S), StructField("merchant_compressed", S),
    StructField("google_type", ArrayType(S)), StructField("promotion", S),
    StructField("promotion_caption", S), StructField("promotion_analytic", S),
    StructField("promo_code", S), StructField("address", S), StructField("latitude", F64),
    StructField("longitude", F64), StructField("start", DT), StructField("end", DT),
    StructField("phone", S), StructField("website", S), StructField("image_url", S),
    StructField("image_path", S), StructField("issuer_exclusivity", S), StructField("raw_input", S),
    StructField("min_pax", I32), StructField("max_pax", I32), StructField("is_online", B),
    StructField("listing_outlet", S), StructField("google_api", B), StructField("terms", S),
    StructField("postal_code", S), StructField("country", S), StructField("sector", S),
    StructField("district", S), StructField("district_name", S), StructField("general_location", S),
    StructField("area", S), StructField("flag", I32), StructField("comments", S),
])

COUNTRY = "SGP"
FEED_IMAGE_BASE = "https://img.example"
LISTING_BANK = "ocbc"
RUN_DATE = "2021-04-01"


def to_standard(deals: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fix the 38 columns, their order and types; a missing column is an error.

    ``keep`` names working columns (such as ``deal_key``) to carry after them.
    """
    missing = [f.name for f in STANDARD_SCHEMA.fields if f.name not in deals.columns]
    if missing:
        raise ValueError(f"standard deal columns missing: {missing}")
    # One SQL projection: the 38 casts reach the JVM in a single call.
    cols = [f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in STANDARD_SCHEMA.fields]
    return deals.selectExpr(*cols, *[f"`{k}`" for k in (keep or [])])


def with_defaults(deals: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add the typed constant or copied columns a source lacks."""
    return deals.withColumns(defaults)


def _classified(df: DataFrame, rules: DataFrame | None, categories: DataFrame) -> DataFrame:
    """std and cc categories plus accepted place types; by rule first when rules are given."""
    text = K.deal_text(F.col("merchant_name"), F.col("promotion"), F.col("terms"))
    if rules is not None:
        bank, key = K.rule_keys(F.col("card_name"), F.col("category"), F.col("subcategory"))
        df = df.withColumn("rule_bank", bank).withColumn("rule_key", key)
        df = K.classify(df, rules, categories, "std", "std_category", text)
        df = K.classify(df, rules, categories, "cc", "cc_buddy_category", text)
        df = df.drop("rule_bank", "rule_key", "std_category_by_rule", "cc_buddy_category_by_rule")
    else:
        for scheme, out in (("std", "std_category"), ("cc", "cc_buddy_category")):
            df = K.with_keyword_scores(df, text, categories, scheme, "_s") \
                .withColumn(out, K.best_category(F.col("_s"))["category"]).drop("_s")
    return K.join_place_types(df, categories, "std_category")


def _located(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Lookup triage and postal regions, which depend on each outlet's address."""
    google_api, outlet = T.lookup_triage(F.col("address"), F.col("is_online"))
    df = df.withColumn("google_api", google_api).withColumn("listing_outlet", outlet)
    return G.postal_region(df, regions)


def feed_deals(rows: DataFrame, rules: DataFrame, categories: DataFrame, regions: DataFrame,
               image_base: str = FEED_IMAGE_BASE, run_date: str = RUN_DATE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Standardise split feed rows: one deal per promotion and outlet, with ``deal_key``.

    ``keep`` names further columns of the rows to carry along.

    Everything that depends only on the record (dates, network, captions,
    categories) is computed once per record, before the address is split into
    outlets.
    """
    keyed = rows.withColumn("_row", row_fingerprint(rows))
    df = keyed.select(
        "_row", "bank", "promo_id", *keep,
        F.col("merchant").alias("merchant_name"),
        T.is_online(F.col("main"), F.col("subcategory")).alias("is_online"),
        T.primary_category(F.col("main")).alias("category"), "subcategory",
        F.col("long_promo").alias("promotion"), F.col("short_promo").alias("promotion_caption"),
        "website", "address", F.col("telephone").alias("phone"), "start_date", "end_date", "terms",
        I.image_url(image_base, F.col("small_image"), F.col("hero_image")).alias("image_url"))
    df = df.withColumns({
        "_validity": D.validity_dates(F.col("start_date"), F.col("end_date"), F.col("terms")),
        "issuer_exclusivity": T.issuer_exclusivity(F.col("terms")),
    })
    df = df.withColumns({
        "start": F.col("_validity.start"), "end": F.col("_validity.end"),
        "merchant_compressed": T.merchant_key(F.col("merchant_name")),
        "promo_code": T.promo_codes(F.col("promotion")),
        "card_name": T.card_handler(F.col("bank"), F.col("issuer_exclusivity")),
        "min_pax": T.pax(F.col("terms"), "min"), "max_pax": T.pax(F.col("terms"), "max"),
        "promotion_analytic": C.promotion_analytic(F.col("promotion_caption")),
        "image_path": I.image_path(F.col("image_url"), "feed", run_date),
    })
    df = _classified(df.drop("_validity"), rules, categories)
    df = explode_outlets(df).withColumn("postal_code", T.postal_extract(F.col("address")))
    df = with_defaults(df, {
        "latitude": F.lit(None).cast("double"), "longitude": F.lit(None).cast("double"),
        "raw_input": F.lit(None).cast("string"), "country": F.lit(COUNTRY),
        "flag": F.lit(None).cast("int"), "comments": F.lit(None).cast("string"),
        "deal_key": F.concat_ws(":", F.lit("feed"), F.col("bank"), F.col("promo_id").cast("string"),
                                F.hex(F.col("_row")), F.col("outlet_pos").cast("string")),
    })
    return _located(df, regions)


def listing_deals(raw: DataFrame, venues: DataFrame, categories: DataFrame, regions: DataFrame,
                  bank: str = LISTING_BANK, run_date: str = RUN_DATE) -> DataFrame:
    """Standardise raw airport listings: one deal per offer and zone, with ``deal_key``."""
    df = G.join_venues(expand_zones(raw), venues)
    start, end = D.validity_sentence(F.col("dates"))
    network = T.issuer_exclusivity(F.col("terms"))
    df = df.select(
        F.concat_ws(":", F.lit("listing"), F.col("listing_page_id").cast("string"),
                    F.col("offer_pos").cast("string"), F.col("zone_pos").cast("string")).alias("deal_key"),
        F.col("merchant").alias("merchant_name"), "promotion", "terms", "address", "latitude",
        "longitude", start.alias("start"), end.alias("end"), F.col("image").alias("image_url"),
        network.alias("issuer_exclusivity"),
        T.card_handler(F.lit(bank), network).alias("card_name"))
    df = df.withColumns({
        "merchant_compressed": T.merchant_key(F.col("merchant_name")),
        "promo_code": T.promo_codes(F.col("promotion")),
        "min_pax": T.pax(F.col("terms"), "min"), "max_pax": T.pax(F.col("terms"), "max"),
        "postal_code": T.postal_extract(F.col("address")),
        "promotion_caption": F.col("promotion"),
        "promotion_analytic": C.promotion_analytic(F.col("promotion")),
        "image_path": I.image_path(F.col("image_url"), "listing", run_date),
    })
    df = with_defaults(df, {
        "is_online": F.lit(False), "category": F.lit(None).cast("string"),
        "subcategory": F.lit(None).cast("string"), "phone": F.lit(None).cast("string"),
        "website": F.lit(None).cast("string"), "raw_input": F.lit(None).cast("string"),
        "country": F.lit(COUNTRY), "flag": F.lit(1), "comments": F.lit(None).cast("string"),
    })
    return _located(_classified(df, None, categories), regions)


# -- registered jobs ----------------------------------------------------------

def _dimensions(spark: SparkSession, root: str):
    """The rule, category and region dimensions."""
    return (read_dimension(spark, root, "category_rules"), read_dimension(spark, root, "categories"),
            read_dimension(spark, root, "regions"))


def feed_record_standard_deals(spark: SparkSession, root: str) -> DataFrame:
    """Already split feed records standardised into the 38-column deal table."""
    rules, cats, regions = _dimensions(spark, root)
    return to_standard(feed_deals(read_table(spark, root, "feed_records"), rules, cats, regions))


def feed_standard_deals(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed payloads split and standardised into the 38-column deal table."""
    rules, cats, regions = _dimensions(spark, root)
    rows = FP.feed_rows(read_table(spark, root, "feed_payloads"))
    return to_standard(feed_deals(rows, rules, cats, regions))


def listing_standard_deals(spark: SparkSession, root: str) -> DataFrame:
    """Fetched airport pages standardised into the 38-column deal table."""
    _, cats, regions = _dimensions(spark, root)
    venues = read_dimension(spark, root, "venues")
    raw = raw_listings(read_table(spark, root, "web_pages"))
    return to_standard(listing_deals(raw, venues, cats, regions))


def _both_sources(spark: SparkSession, root: str) -> DataFrame:
    rules, cats, regions = _dimensions(spark, root)
    venues = read_dimension(spark, root, "venues")
    feed = to_standard(feed_deals(read_table(spark, root, "feed_records"), rules, cats, regions),
                       keep=["deal_key"]).withColumn("source", F.lit("feed"))
    listing = to_standard(listing_deals(raw_listings(read_table(spark, root, "web_pages")), venues,
                                        cats, regions), keep=["deal_key"]).withColumn("source", F.lit("listing"))
    return feed.unionByName(listing, allowMissingColumns=True)


def branch_union(spark: SparkSession, root: str) -> DataFrame:
    """Feed and listing deals combined by column name, tagged with their source."""
    return _both_sources(spark, root).select("source", "merchant_name", "address")


def source_defaults(spark: SparkSession, root: str) -> DataFrame:
    """The constant and copied columns each source fills in, per deal."""
    return _both_sources(spark, root).select(
        "source", "deal_key", "is_online", "category", "subcategory", "phone", "website",
        "latitude", "longitude", "promotion_caption", "raw_input", "country", "flag", "comments")


def standard_schema(spark: SparkSession, root: str) -> DataFrame:
    """Both sources in the fixed 38-column standard layout."""
    return to_standard(_both_sources(spark, root))


def extract_files(spark: SparkSession, root: str, run_date: str = RUN_DATE, extracts: str | None = None) -> DataFrame:
    """The day's standard deals of both sources written as dated CSV extracts, read back.

    Each source lands under ``run_date=<d>/source=<s>/`` in the folder
    ``extracts`` (by default a fresh one under the checkpoint root), with a header
    line. A rerun of a day replaces its extract for readers. The rows read back equal the
    standard deal table, typed, with their source.
    """
    rules, cats, regions = _dimensions(spark, root)
    venues = read_dimension(spark, root, "venues")
    sources = {
        "feed": to_standard(feed_deals(read_table(spark, root, "feed_records"), rules, cats, regions)),
        "listing": to_standard(listing_deals(raw_listings(read_table(spark, root, "web_pages")), venues,
                                             cats, regions)),
    }
    folder = extracts or run_folder(spark, "extracts")
    back = None
    for source, deals in sources.items():
        write_dated_csv(deals, folder, run_date, source)
        rows = read_dated_csv(spark, folder, run_date, source, STANDARD_SCHEMA) \
            .withColumn("source", F.lit(source))
        back = rows if back is None else back.unionByName(rows)
    return back

