"""Per-deal field jobs over already split feed records.

Each function takes ``(spark, root)`` — the folder holding the landed tables —
and returns one output row per feed record (repeated records repeated), keyed
by ``promo_id``. They are narrow jobs: one scan, no shuffle, expressions only.
The SQL constants beside them state the same results for DuckDB, where the
rule can be written in plain SQL, and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealloom.functions import captions as C
from dealloom.functions import dates as D
from dealloom.functions import images as I
from dealloom.functions import text as T
from dealloom.operators import classify as K
from dealloom.session import run_folder
from dealloom.sources.sinks import write_table
from dealloom.sources.tables import read_dimension, read_table
from dealloom.sources.versions import read_latest, write_next

# Default image host and run date used to name image files.
IMAGE_BASE = "https://img.example"
RUN_DATE = "2021-04-01"
IMAGE_FOLDER = "images/named/"


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_records")


def feed_projection(spark: SparkSession, root: str) -> DataFrame:
    """Select and rename the feed's fields to the standard deal names."""
    return records(spark, root).select(
        "promo_id", F.col("merchant").alias("merchant_name"), F.col("main").alias("category"),
        "subcategory", F.col("long_promo").alias("promotion"),
        F.col("short_promo").alias("promotion_caption"), "website", "address",
        F.col("telephone").alias("phone"), F.col("start_date").alias("start_text"),
        F.col("end_date").alias("end_text"), "terms")


FEED_PROJECTION_SQL = """
SELECT promo_id, merchant AS merchant_name, main AS category, subcategory,
       long_promo AS promotion, short_promo AS promotion_caption, website, address,
       telephone AS phone, start_date AS start_text, end_date AS end_text, terms
FROM feed_records
"""


def online_flag(spark: SparkSession, root: str) -> DataFrame:
    """Mark deals as online when category or subcategory mentions 'online'."""
    return records(spark, root).select(
        "promo_id", T.is_online(F.col("main"), F.col("subcategory")).alias("is_online"))


ONLINE_FLAG_SQL = """
SELECT promo_id,
       coalesce(contains(main, 'online'), false) OR coalesce(contains(subcategory, 'online'), false)
         AS is_online
FROM feed_records
"""


def primary_category(spark: SparkSession, root: str) -> DataFrame:
    """Keep the first pipe-separated token of each category."""
    return records(spark, root).select("promo_id", T.primary_category(F.col("main")).alias("category"))


PRIMARY_CATEGORY_SQL = """
SELECT promo_id, nullif(split_part(main, '|', 1), '') AS category FROM feed_records
"""


def lookup_triage(spark: SparkSession, root: str) -> DataFrame:
    """Mark deals needing a store lookup and those that only point to an outlet list."""
    r = records(spark, root)
    google_api, outlet = T.lookup_triage(F.col("address"), T.is_online(F.col("main"), F.col("subcategory")))
    return r.select("promo_id", google_api.alias("google_api"), outlet.alias("listing_outlet"))


LOOKUP_TRIAGE_SQL = """
WITH r AS (
  SELECT promo_id, address,
         coalesce(contains(main, 'online'), false) OR coalesce(contains(subcategory, 'online'), false) AS online,
         (contains(address, 'www') OR contains(address, 'website') OR contains(address, 'participating outlets')
          OR contains(address, 'http') OR contains(address, 'Valid at all') OR contains(address, 'Click here')
          OR contains(address, 'View here')) AS pointer
  FROM feed_records)
SELECT promo_id,
       CASE WHEN address IS NULL OR address = '' THEN NOT online WHEN pointer THEN true ELSE false END
         AS google_api,
       CASE WHEN address IS NOT NULL AND address <> '' AND pointer THEN lower(address) END AS listing_outlet
FROM r
"""


def merchant_key(spark: SparkSession, root: str) -> DataFrame:
    """Compress each merchant name to a lower-case key without ASCII spaces."""
    return records(spark, root).select(
        "promo_id", T.merchant_key(F.col("merchant")).alias("merchant_compressed"))


MERCHANT_KEY_SQL = """
SELECT promo_id, replace(lower(merchant), ' ', '') AS merchant_compressed FROM feed_records
"""


def promo_codes(spark: SparkSession, root: str) -> DataFrame:
    """Promo codes mentioned in the terms."""
    return records(spark, root).select("promo_id", T.promo_codes(F.col("terms")).alias("promo_code"))


def party_size(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum party sizes written in the terms."""
    t = F.col("terms")
    return records(spark, root).select("promo_id", T.pax(t, "min").alias("min_pax"),
                                       T.pax(t, "max").alias("max_pax"))


PARTY_SIZE_SQL = """
SELECT promo_id,
       TRY_CAST(nullif(regexp_extract(terms, '[mM]in[a-zA-Z ]* (\\d{1,2}) p[a-zA-Z]*', 1), '') AS INTEGER) AS min_pax,
       TRY_CAST(nullif(regexp_extract(terms, '[mM]ax[a-zA-Z ]* (\\d{1,2}) p[a-zA-Z]*', 1), '') AS INTEGER) AS max_pax
FROM feed_records
"""


def phone_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Phone numbers written as two groups of four digits, joined by '/'."""
    return records(spark, root).select("promo_id", T.phone_numbers(F.col("telephone")).alias("phones"))


# Phone numbers stated in SQL without look-arounds: the text is cut into digit
# runs and single other characters; a match is a run of exactly four digits,
# one character and another such run. Overlapping candidates (sharing a run)
# form chains, and a left-to-right scan takes every other one of a chain.
PHONE_NUMBERS_SQL = """
WITH rec AS MATERIALIZED (SELECT row_number() OVER () AS rid, promo_id, telephone FROM feed_records),
tk AS (SELECT rid, regexp_extract_all(telephone, '[0-9]+|[^0-9]') AS t FROM rec),
ks AS (SELECT rid, t, unnest(range(1, len(t) - 1)) AS k FROM tk WHERE len(t) >= 3),
vs AS (SELECT rid, k, t[k] || t[k + 1] || t[k + 2] AS m FROM ks
       WHERE regexp_full_match(t[k], '[0-9]{4}') AND NOT regexp_full_match(t[k + 1], '[0-9]+')
         AND regexp_full_match(t[k + 2], '[0-9]{4}')),
ch AS (SELECT *, k - 2 * row_number() OVER (PARTITION BY rid ORDER BY k) AS grp FROM vs),
pick AS (SELECT rid, k, m FROM (SELECT *, row_number() OVER (PARTITION BY rid, grp ORDER BY k) AS o FROM ch)
         WHERE o % 2 = 1),
agg AS (SELECT rid, string_agg(m, '/' ORDER BY k) AS phones FROM pick GROUP BY rid)
SELECT rec.promo_id, agg.phones FROM rec LEFT JOIN agg ON agg.rid = rec.rid
"""

def issuer_exclusivity(spark: SparkSession, root: str) -> DataFrame:
    """The card network the terms mention most."""
    return records(spark, root).select("promo_id", T.issuer_exclusivity(F.col("terms")).alias("network"))


_NETWORK_SQL = """
  CASE WHEN greatest(v, m, a, u) = 0 OR v IS NULL THEN 'all'
       WHEN v = greatest(v, m, a, u) THEN 'visa'
       WHEN m = greatest(v, m, a, u) THEN 'master'
       WHEN a = greatest(v, m, a, u) THEN 'amex'
       ELSE 'unionpay' END"""

_COUNTS_SQL = """
  (length(lower(terms)) - length(replace(lower(terms), 'visa', ''))) // 4 AS v,
  (length(lower(terms)) - length(replace(lower(terms), 'mastercard', ''))) // 10
    + (length(lower(terms)) - length(replace(lower(terms), 'master card', ''))) // 11 AS m,
  (length(lower(terms)) - length(replace(lower(terms), 'americanexpress', ''))) // 15
    + (length(lower(terms)) - length(replace(lower(terms), 'american express', ''))) // 16 AS a,
  (length(lower(terms)) - length(replace(lower(terms), 'unionpay', ''))) // 8
    + (length(lower(terms)) - length(replace(lower(terms), 'union pay', ''))) // 9 AS u"""

ISSUER_EXCLUSIVITY_SQL = f"""
WITH c AS (SELECT promo_id, bank, {_COUNTS_SQL} FROM feed_records)
SELECT promo_id, {_NETWORK_SQL} AS network FROM c
"""


PROMO_CODES_SQL = r"""
SELECT promo_id,
       nullif(array_to_string(list_filter(list_transform(string_split(upper(terms), chr(10)),
           lambda l: regexp_replace(regexp_extract(l, '(?s)^.*PROMO CODE(?: ?:)?\s*(\S*)', 1),
                                    '[:;"'',()\[\]{}]', '', 'g')),
           lambda c: length(c) > 2), ' '), '') AS promo_code
FROM feed_records
"""

# Unicode white space as Java's (?U)\s sees it.
_UWS = r"[\s\x{0B}\x{85}\p{Z}]"

CLEAN_TEXT_SQL = f"""
SELECT promo_id, regexp_replace(terms, '<[^\\n]*?>', ' ', 'g') AS no_tags,
       regexp_replace(
         replace(replace(replace(replace(replace(replace(replace(
           replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
           replace(replace(replace(replace(replace(replace(terms,
             '<p>', ' '), '</p>', ' '), '<span>', ' '), '</span>', ' '), '<div>', ' '), '</div>', ' '),
             '<ul>', ' '), '</ul>', ' '), '<br>', ' '), '&ldquo;', ' '), '&rdquo;', ' '), '&amp;', ' '),
             '&reg;', ' '), '&rsquo;s', ' '), '&nbsp;', ' '), '*#', ' '), '^', ' '), '*', ' '),
             '&lsaquo;', '<'), '&lt;', '<'), '&rsaquo;', '>'), '&gt;', '>'), '&percnt;', '%'),
             'S&dollar;', 'S$'), 'SGD', 'S$'),
         '^{_UWS}+|{_UWS}+$', '', 'g') AS cleaned
FROM feed_records
"""

SEARCH_KEYWORD_SQL = r"""
SELECT merchant,
       lower(replace(replace(replace(replace(replace(replace(
         regexp_replace(replace(merchant, ' ', '%20'), '<[^\n]*?>', '', 'g'),
         '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')) AS keyword
FROM (SELECT DISTINCT merchant FROM feed_records)
"""

def card_handler(spark: SparkSession, root: str) -> DataFrame:
    """Card handler key '<bank>_<network>' of each deal."""
    return records(spark, root).select(
        "promo_id", T.card_handler(F.col("bank"), T.issuer_exclusivity(F.col("terms"))).alias("card_name"))


CARD_HANDLER_SQL = f"""
WITH c AS (SELECT promo_id, bank, {_COUNTS_SQL} FROM feed_records)
SELECT promo_id, bank || '_' || {_NETWORK_SQL} AS card_name FROM c
"""


def _rule_keys(r: DataFrame) -> DataFrame:
    card = T.card_handler(F.col("bank"), T.issuer_exclusivity(F.col("terms")))
    bank, key = K.rule_keys(card, T.primary_category(F.col("main")), F.col("subcategory"))
    return r.withColumn("rule_bank", bank).withColumn("rule_key", key)


def category_rule_key(spark: SparkSession, root: str) -> DataFrame:
    """The category rule bank and key of each deal."""
    return _rule_keys(records(spark, root)).select("promo_id", "rule_bank", "rule_key")


CATEGORY_RULE_KEY_SQL = """
SELECT promo_id, bank AS rule_bank,
       CASE WHEN bank IN ('citi', 'scb')
            THEN lower(coalesce(nullif(split_part(main, '|', 1), ''), 'nan')) || '#' || lower(coalesce(subcategory, 'nan'))
            ELSE lower(coalesce(nullif(split_part(main, '|', 1), ''), 'nan')) END AS rule_key
FROM feed_records
"""


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Terms stripped of markup and entities in two independent passes."""
    t = F.col("terms")
    return records(spark, root).select("promo_id", T.remove_tags(t).alias("no_tags"),
                                       T.clean_text(t).alias("cleaned"))


def image_url(spark: SparkSession, root: str, base: str = IMAGE_BASE) -> DataFrame:
    """Image URL from the small image, else the hero image."""
    return records(spark, root).select(
        "promo_id", I.image_url(base, F.col("small_image"), F.col("hero_image")).alias("image_url"))


IMAGE_URL_SQL = f"""
SELECT promo_id,
       CASE WHEN coalesce(small_image, '') <> '' THEN '{IMAGE_BASE}' || small_image
            WHEN coalesce(hero_image, '') <> '' THEN '{IMAGE_BASE}' || hero_image END AS image_url
FROM feed_records
"""


def _image_urls(spark: SparkSession, root: str, base: str) -> DataFrame:
    return records(spark, root).withColumn(
        "image_url", I.image_url(base, F.col("small_image"), F.col("hero_image")))


def image_path(spark: SparkSession, root: str, base: str = IMAGE_BASE, source: str = "feed",
               run_date: str = RUN_DATE) -> DataFrame:
    """Local image file path of each deal."""
    return _image_urls(spark, root, base).select(
        "promo_id", I.image_path(F.col("image_url"), source, run_date).alias("image_path"))


def image_path_named(spark: SparkSession, root: str, base: str = IMAGE_BASE,
                     folder: str = IMAGE_FOLDER) -> DataFrame:
    """Image files named by the deal's id and the URL's extension."""
    return _image_urls(spark, root, base).select(
        "promo_id", I.image_path_named(F.col("image_url"), folder,
                                       F.col("promo_id").cast("string")).alias("image_path"))


def new_image_manifest(spark: SparkSession, root: str, base: str = IMAGE_BASE,
                       known: DataFrame | None = None, state: str | None = None) -> DataFrame:
    """Image files the day's folder lacks, each once with the smallest URL to fetch.

    Files in ``known`` are left out. ``state`` is a folder that outlives the run and
    keeps the list of all files given out so far; those are left out too.
    """
    named = _image_urls(spark, root, base).where(F.col("image_url").isNotNull()) \
        .select(I.image_file_name(F.col("image_url")).alias("file_name"), "image_url")
    files = named.groupBy("file_name").agg(F.min("image_url").alias("url"))
    earlier = read_latest(spark, state) if state else None
    for table in (known, earlier):
        if table is not None:
            files = files.join(table.select("file_name"), "file_name", "left_anti")
    if state:
        write_next(files if earlier is None else earlier.unionByName(files), state)
    return files


_IMAGE_NAMES_SQL = f"""
u AS (SELECT promo_id,
             CASE WHEN coalesce(small_image, '') <> '' THEN '{IMAGE_BASE}' || small_image
                  WHEN coalesce(hero_image, '') <> '' THEN '{IMAGE_BASE}' || hero_image END AS image_url
      FROM feed_records),
n AS (SELECT *, string_split(image_url, '/')[-1] AS name FROM u),
c AS (SELECT *, split_part(name, '\\', 1) AS cut FROM n),
files AS (
  SELECT promo_id, image_url,
         CASE WHEN suffix(name, '.jpg') OR suffix(name, '.jpeg') OR suffix(name, '.png') THEN name
              WHEN suffix(cut, '.jpg') OR suffix(cut, '.jpeg') OR suffix(cut, '.png') THEN cut
              ELSE split_part(cut, '?', 1) END AS file_name
  FROM c)
"""

IMAGE_PATH_SQL = f"""
WITH {_IMAGE_NAMES_SQL}
SELECT promo_id, CASE WHEN image_url IS NOT NULL THEN 'images/feed/{RUN_DATE}/' || file_name END AS image_path
FROM files
"""

IMAGE_PATH_NAMED_SQL = f"""
WITH {_IMAGE_NAMES_SQL}
SELECT promo_id,
       CASE WHEN image_url IS NOT NULL
            THEN '{IMAGE_FOLDER}' || CAST(promo_id AS VARCHAR) ||
                 coalesce(nullif(regexp_extract(image_url, '(\\.jpg|\\.png)', 1), ''), '.jpg') END AS image_path
FROM files
"""

NEW_IMAGE_MANIFEST_SQL = f"""
WITH {_IMAGE_NAMES_SQL}
SELECT file_name, min(image_url) AS url FROM files WHERE image_url IS NOT NULL GROUP BY file_name
"""

def date_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Feed start and end date texts parsed into dates."""
    return records(spark, root).select(
        "promo_id", D.standardize_date(F.col("start_date")).alias("start"),
        D.standardize_date(F.col("end_date")).alias("end"))


def validity_window(spark: SparkSession, root: str) -> DataFrame:
    """Validity dates from the dates written in the terms, else the feed's dates."""
    v = records(spark, root).withColumn(
        "_v", D.validity_dates(F.col("start_date"), F.col("end_date"), F.col("terms")))
    return v.select("promo_id", F.col("_v.start").alias("start"), F.col("_v.end").alias("end"))


# Date parsing stated in SQL: each format is tried only on text of its exact
# shape, so four-digit-year formats never read a two-digit year.
_SQL_DATE_FORMATS = [
    ("t", r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", "%Y-%m-%d %H:%M:%S"),
    ("t", r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
    ("t", r"\d{1,2}-[A-Za-z]+-\d{2}", "%d-%B-%y"),
    ("t", r"\d{1,2}-[A-Za-z]+-\d{2}", "%d-%b-%y"),
    ("t", r"\d{1,2}/\d{1,2}/\d{2}", "%d/%m/%y"),
    ("w", r"[A-Za-z]+ \d{1,2} \d{4}", "%B %d %Y"),
    ("w", r"\d{1,2} [A-Za-z]+ \d{4}", "%d %b %Y"),
    ("w", r"\d{1,2} [A-Za-z]+ \d{2}", "%d %b %y"),
    ("w", r"\d{1,2} [A-Za-z]+ \d{4}", "%d %B %Y"),
    ("t", r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
]


def _date_forms_sql(text: str, prefix: str) -> str:
    """Select-list items <prefix>_t (trimmed) and <prefix>_w (no commas, single spaces)."""
    t = f"regexp_replace({text}, '^{_UWS}+|{_UWS}+$', '', 'g')"
    return (f"{t} AS {prefix}_t, "
            f"trim(regexp_replace(replace({t}, ',', ''), ' +', ' ', 'g')) AS {prefix}_w")


def _date_parse_sql(prefix: str) -> str:
    tries = [f"CASE WHEN regexp_full_match({prefix}_{form}, '{shape}') "
             f"THEN CAST(try_strptime({prefix}_{form}, '{fmt}') AS DATE) END"
             for form, shape, fmt in _SQL_DATE_FORMATS]
    return "coalesce(" + ", ".join(tries) + ")"


DATE_STANDARDIZE_SQL = f"""
WITH d AS (SELECT promo_id, {_date_forms_sql('start_date', 's')}, {_date_forms_sql('end_date', 'e')}
           FROM feed_records)
SELECT promo_id, {_date_parse_sql('s')} AS start, {_date_parse_sql('e')} AS "end" FROM d
"""

VALIDITY_WINDOW_SQL = f"""
WITH m AS (
  SELECT promo_id, start_date, end_date,
         coalesce(contains(terms, 'booking period'), false) OR coalesce(contains(terms, 'stay period'), false)
           AS period,
         regexp_extract_all(terms, '\\d{{1,2}} [ADFJMNOS]\\w* \\d{{4}}') AS found
  FROM feed_records),
s AS (
  SELECT promo_id,
         CASE WHEN period OR coalesce(len(found), 0) NOT IN (1, 2) THEN start_date
              WHEN len(found) = 1 THEN NULL ELSE found[1] END AS start_src,
         CASE WHEN period OR coalesce(len(found), 0) NOT IN (1, 2) THEN end_date
              WHEN len(found) = 1 THEN found[1] ELSE found[2] END AS end_src
  FROM m),
d AS (SELECT promo_id, {_date_forms_sql('start_src', 's')}, {_date_forms_sql('end_src', 'e')} FROM s)
SELECT promo_id, {_date_parse_sql('s')} AS start, {_date_parse_sql('e')} AS "end" FROM d
"""

def _caption_query(spark: SparkSession, root: str, rule) -> DataFrame:
    return records(spark, root).select("promo_id", rule(F.col("short_promo")).alias("caption"))


def caption_one_for_one(spark: SparkSession, root: str) -> DataFrame:
    """Normalise one-for-one wording of captions."""
    return _caption_query(spark, root, C.one_for_one)


CAPTION_ONE_FOR_ONE_SQL = """
SELECT promo_id,
       replace(replace(replace(short_promo, '1 for 1', '1-for-1'), '1-For-1', '1-for-1'),
               'Buy 1 get 1 free', '1-for-1') AS caption
FROM feed_records
"""


def caption_currency(spark: SparkSession, root: str) -> DataFrame:
    """Normalise Singapore-dollar amounts of captions."""
    return _caption_query(spark, root, C.currency)


CAPTION_CURRENCY_SQL = """
SELECT promo_id, replace(regexp_replace(short_promo, '(\\d+)SGD', 'S$\\1', 'g'), 'SGD', 'S$') AS caption
FROM feed_records
"""


def caption_dining(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite 'N dines free with M paying' captions as 'pay M dine N+M'."""
    return _caption_query(spark, root, C.dining)


def caption_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Apply the seven ordered phrase rewrites to captions."""
    return _caption_query(spark, root, C.phrases)


CAPTION_PHRASES_SQL = """
SELECT promo_id,
  replace(replace(replace(replace(replace(replace(replace(short_promo,
    'with no min. spend', ''), 'min.', 'minimum'), 'with min $', 'with minimum S$'),
    'with a min spend of ', 'with a minimum spend of '), 'regular-priced', 'regular price'),
    'late check-...', 'late check-out'), '...', '') AS caption
FROM feed_records
"""


def caption_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite spend thresholds of captions."""
    return _caption_query(spark, root, C.thresholds)


CAPTION_THRESHOLDS_SQL = """
SELECT promo_id,
  regexp_replace(regexp_replace(short_promo, ' every spend of S\\$([0-9.,]+)', ' every S$\\1 spend', 'g'),
                 'above S\\$([0-9.,]+)', 'minimum S$\\1', 'g') AS caption
FROM feed_records
"""


# Caption rules as SQL expressions over a column, so the chain can be stated
# stage by stage.
def _one_for_one_sql(c: str) -> str:
    return (f"replace(replace(replace({c}, '1 for 1', '1-for-1'), '1-For-1', '1-for-1'), "
            f"'Buy 1 get 1 free', '1-for-1')")


def _currency_sql(c: str) -> str:
    return f"replace(regexp_replace({c}, '(\\d+)SGD', 'S$\\1', 'g'), 'SGD', 'S$')"


_DINING_SQL_PATTERNS = [r"(\d+) dines free with (\d+) paying guests",
                        r"(\d+) dines free with every (\d+) paying adults"]


def _dining_sql(c: str) -> str:
    branches = []
    for p in _DINING_SQL_PATTERNS:
        n, m = f"regexp_extract({c}, '{p}', 1)", f"regexp_extract({c}, '{p}', 2)"
        total = f"CAST(CAST({n} AS HUGEINT) + CAST({m} AS HUGEINT) AS VARCHAR)"
        branches.append(f"WHEN regexp_matches({c}, '{p}') "
                        f"THEN regexp_replace({c}, '{p}', ' pay ' || {m} || ' dine ' || {total})")
    return "CASE " + " ".join(branches) + f" ELSE {c} END"


def _phrases_sql(c: str) -> str:
    return (f"replace(replace(replace(replace(replace(replace(replace({c}, "
            f"'with no min. spend', ''), 'min.', 'minimum'), 'with min $', 'with minimum S$'), "
            f"'with a min spend of ', 'with a minimum spend of '), 'regular-priced', 'regular price'), "
            f"'late check-...', 'late check-out'), '...', '')")


def _thresholds_sql(c: str) -> str:
    return (f"regexp_replace(regexp_replace({c}, ' every spend of S\\$([0-9.,]+)', ' every S$\\1 spend', 'g'), "
            f"'above S\\$([0-9.,]+)', 'minimum S$\\1', 'g')")


CAPTION_DINING_SQL = f"""
SELECT promo_id, {_dining_sql('short_promo')} AS caption FROM feed_records
"""

PROMOTION_ANALYTIC_SQL = f"""
WITH s1 AS (SELECT promo_id, {_one_for_one_sql('short_promo')} AS c FROM feed_records),
s2 AS (SELECT promo_id, {_currency_sql('c')} AS c FROM s1),
s3 AS (SELECT promo_id, {_dining_sql('c')} AS c FROM s2),
s4 AS (SELECT promo_id, {_phrases_sql('c')} AS c FROM s3),
s5 AS (SELECT promo_id, {_thresholds_sql('c')} AS c FROM s4)
SELECT promo_id, c AS promotion_analytic FROM s5
"""

def promotion_analytic(spark: SparkSession, root: str) -> DataFrame:
    """Apply the five caption rules in order."""
    return records(spark, root).select(
        "promo_id", C.promotion_analytic(F.col("short_promo")).alias("promotion_analytic"))


def search_keyword(spark: SparkSession, root: str) -> DataFrame:
    """The place-search keyword of each distinct merchant text."""
    return records(spark, root).select("merchant").distinct() \
        .select("merchant", T.search_keyword(F.col("merchant")).alias("keyword"))


# -- classification ---------------------------------------------------------

def _scored_text(r: DataFrame):
    return K.deal_text(F.col("merchant"), F.col("long_promo"), F.col("terms"))


def keyword_scores(spark: SparkSession, root: str) -> DataFrame:
    """Keyword hits per deal and category under each scheme (categories with hits only).

    Both schemes are scored in the same pass over the records.
    """
    r = records(spark, root)
    cats = read_dimension(spark, root, "categories")
    text = _scored_text(r)
    scored = K.with_keyword_scores(K.with_keyword_scores(r, text, cats, "std", "_std"), text, cats, "cc", "_cc")
    tagged = F.concat(
        F.transform("_std", lambda s: F.struct(F.lit("std").alias("scheme"), s["category"].alias("category"),
                                               s["hits"].alias("hits"))),
        F.transform("_cc", lambda s: F.struct(F.lit("cc").alias("scheme"), s["category"].alias("category"),
                                              s["hits"].alias("hits"))))
    return scored.select("promo_id", F.explode(tagged).alias("s")).where(F.col("s.hits") > 0) \
        .select("promo_id", "s.scheme", "s.category", "s.hits")


def keyword_classify(spark: SparkSession, root: str) -> DataFrame:
    """Each deal's top keyword category under the std scheme, with its score."""
    r = records(spark, root)
    cats = read_dimension(spark, root, "categories")
    best = K.best_category(F.col("_s"))
    return K.with_keyword_scores(r, _scored_text(r), cats, "std", "_s").select(
        "promo_id", best["category"].alias("category"), best["score"].alias("score"))


def category_rule_join(spark: SparkSession, root: str) -> DataFrame:
    """Each deal's std category rule looked up by bank and key."""
    r = _rule_keys(records(spark, root))
    rules = read_dimension(spark, root, "category_rules")
    return K.join_rules(r, rules, "std").select("promo_id", "rule_matched", "rule_category", "use_keywords")


def _classified(spark: SparkSession, root: str, scheme: str, out: str) -> DataFrame:
    r = _rule_keys(records(spark, root))
    rules = read_dimension(spark, root, "category_rules")
    cats = read_dimension(spark, root, "categories")
    return K.classify(r, rules, cats, scheme, out, _scored_text(r))


def category_standard(spark: SparkSession, root: str) -> DataFrame:
    """Each deal's std category: the rule's label, else the keyword classifier."""
    return _classified(spark, root, "std", "std_category").select(
        "promo_id", "std_category", F.col("std_category_by_rule").alias("by_rule"))


def category_secondary(spark: SparkSession, root: str) -> DataFrame:
    """Each deal's category under the cc scheme."""
    return _classified(spark, root, "cc", "cc_buddy_category").select(
        "promo_id", "cc_buddy_category", F.col("cc_buddy_category_by_rule").alias("by_rule"))


def place_type_join(spark: SparkSession, root: str) -> DataFrame:
    """The accepted place types of each deal's std category."""
    cats = read_dimension(spark, root, "categories")
    classified = _classified(spark, root, "std", "std_category")
    return K.join_place_types(classified, cats, "std_category").select("promo_id", "google_type")


# Classification stated in SQL. Feed rows get a row id so that repeated rows
# stay repeated; keywords are trimmed, lower-cased whole tokens of a scheme.
_TOKEN_RE = r"[\p{L}\p{N}_]{2,}"
def _class_base_sql(source: str = "feed_records") -> str:
    """WITH-list: rec (source rows with a row id), kw, toks and hits."""
    return _CLASS_BASE_TEMPLATE.replace("{source}", source)


_CLASS_BASE_TEMPLATE = f"""
rec AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM {{source}}),
kw AS (SELECT DISTINCT scheme, category, category_rank, keyword
       FROM (SELECT scheme, category, category_rank,
                    lower(regexp_replace(unnest(keywords), '^\\s+|\\s+$', '', 'g')) AS keyword
             FROM categories)
       WHERE regexp_full_match(keyword, '{_TOKEN_RE}')),
toks AS (SELECT rid, unnest(regexp_extract_all(lower(concat_ws(' ', merchant, long_promo, terms)),
                                               '{_TOKEN_RE}')) AS tok FROM rec),
hits AS (SELECT rid, scheme, category, category_rank, count(*) AS hits
         FROM toks JOIN kw ON tok = keyword GROUP BY ALL)
"""


def _keyword_best_sql(scheme: str) -> str:
    """rid, category, score: most hits, ties and no hits to the lowest rank."""
    return f"""
kwbest_{scheme} AS (
  SELECT rec.rid, coalesce(b.category, (SELECT category FROM categories WHERE scheme = '{scheme}'
                                         ORDER BY category_rank LIMIT 1)) AS category,
         coalesce(b.hits, 0) AS score
  FROM rec LEFT JOIN (
    SELECT rid, category, hits FROM (
      SELECT *, row_number() OVER (PARTITION BY rid ORDER BY hits DESC, category_rank) AS k
      FROM hits WHERE scheme = '{scheme}') WHERE k = 1) b ON b.rid = rec.rid)
"""


def _rule_sql(scheme: str) -> str:
    """rid, rule_matched, rule_category, use_keywords under one scheme's rules."""
    return f"""
rules_{scheme} AS (
  SELECT rule_bank, rule_key, category AS rule_category, use_keywords FROM (
    SELECT bank AS rule_bank, lower(regexp_replace(rule_key, '^\\s+|\\s+$', '', 'g')) AS rule_key,
           category, use_keywords,
           row_number() OVER (PARTITION BY bank, lower(regexp_replace(rule_key, '^\\s+|\\s+$', '', 'g'))
                              ORDER BY rule_key <> lower(regexp_replace(rule_key, '^\\s+|\\s+$', '', 'g')),
                                       rule_key) AS k
    FROM category_rules WHERE scheme = '{scheme}') WHERE k = 1),
keys AS (
  SELECT rid, bank AS rule_bank,
         CASE WHEN bank IN ('citi', 'scb')
              THEN lower(coalesce(nullif(split_part(main, '|', 1), ''), 'nan')) || '#' || lower(coalesce(subcategory, 'nan'))
              ELSE lower(coalesce(nullif(split_part(main, '|', 1), ''), 'nan')) END AS rule_key
  FROM rec),
ruled_{scheme} AS (
  SELECT keys.rid, r.rule_bank IS NOT NULL AS rule_matched, r.rule_category, r.use_keywords
  FROM keys LEFT JOIN rules_{scheme} r ON r.rule_bank = keys.rule_bank AND r.rule_key = keys.rule_key)
"""


def _category_sql(scheme: str, source: str = "feed_records") -> str:
    """WITH-list ending in cat_<scheme>(rid, promo_id, category, by_rule)."""
    return _class_base_sql(source) + "," + _keyword_best_sql(scheme) + "," + _rule_sql(scheme) + f""",
cat_{scheme} AS (
  SELECT rec.rid, rec.promo_id,
         CASE WHEN r.rule_matched AND NOT coalesce(r.use_keywords, false) AND r.rule_category IS NOT NULL
              THEN r.rule_category ELSE b.category END AS category,
         coalesce(r.rule_matched AND NOT coalesce(r.use_keywords, false) AND r.rule_category IS NOT NULL,
                  false) AS by_rule
  FROM rec JOIN ruled_{scheme} r ON r.rid = rec.rid JOIN kwbest_{scheme} b ON b.rid = rec.rid)
"""


KEYWORD_SCORES_SQL = f"""
WITH {_class_base_sql()}
SELECT rec.promo_id, hits.scheme, hits.category, hits.hits FROM hits JOIN rec ON rec.rid = hits.rid
"""

KEYWORD_CLASSIFY_SQL = f"""
WITH {_class_base_sql()}, {_keyword_best_sql('std')}
SELECT rec.promo_id, b.category, b.score FROM rec JOIN kwbest_std b ON b.rid = rec.rid
"""

CATEGORY_RULE_JOIN_SQL = f"""
WITH {_class_base_sql()}, {_rule_sql('std')}
SELECT rec.promo_id, r.rule_matched, r.rule_category, r.use_keywords
FROM rec JOIN ruled_std r ON r.rid = rec.rid
"""

CATEGORY_STANDARD_SQL = f"""
WITH {_category_sql('std')}
SELECT promo_id, category AS std_category, by_rule FROM cat_std
"""

CATEGORY_SECONDARY_SQL = f"""
WITH {_category_sql('cc')}
SELECT promo_id, category AS cc_buddy_category, by_rule FROM cat_cc
"""

PLACE_TYPE_JOIN_SQL = f"""
WITH {_category_sql('std')},
types AS (SELECT DISTINCT lower(category) AS key, place_types FROM categories WHERE scheme = 'std')
SELECT c.promo_id, t.place_types AS google_type
FROM cat_std c LEFT JOIN types t ON t.key = lower(c.category)
"""


def rule_lookups(spark: SparkSession, root: str) -> DataFrame:
    """The category schemes flattened to one keyword row per scheme, category and keyword.

    The three lookups of both schemes (rules by bank and key, keywords, accepted
    place types) are stored as tables in a fresh folder under the checkpoint
    root; the keyword table is read back from there.
    """
    cats = read_dimension(spark, root, "categories")
    rules = read_dimension(spark, root, "category_rules")
    folder = run_folder(spark, "rule-lookups")
    tables = K.lookup_tables(rules, cats)
    for name, table in tables.items():
        write_table(table, f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/keywords")


RULE_LOOKUPS_SQL = """
SELECT DISTINCT ON (scheme, category, keyword) scheme, category, category_rank, keyword,
       regexp_full_match(keyword, '[\\p{L}\\p{N}_]{2,}') AS single_token
FROM (SELECT scheme, category, category_rank, lower(trim(unnest(keywords))) AS keyword FROM categories)
WHERE keyword IS NOT NULL
"""
