"""Outlet-level jobs, cache jobs and reports over feed records.

Outlet jobs explode each record into its outlets with no shuffle and join the
fixed region dimension by broadcast. Reports aggregate with partial (map-side)
aggregation first, so a merchant holding a large share of rows never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealloom.functions import dates as D
from dealloom.functions import text as T
from dealloom.operators import cache as CA
from dealloom.operators import classify as K
from dealloom.operators import geo as G
from dealloom.operators.ids import with_dense_index
from dealloom.operators.outlets import explode_outlets
from dealloom.operators.promotions import current_promotions, merge_promotions, row_fingerprint
from dealloom.plans import feed_fields as FF
from dealloom.plans.feed_fields import _COUNTS_SQL, _NETWORK_SQL, _rule_keys, _scored_text, records
from dealloom.session import run_folder
from dealloom.sources.tables import dimension_rows, read_dimension, read_table
from dealloom.sources.versions import read_latest, write_next

# Default run timestamp (UTC) stamped into deal ids and new cache entries.
RUN_TS = "2021-04-01 00:00:00"
# Where no promotions table is kept yet, records landed before this time build it and the rest are merged into it.
FIRST_BATCH_UNTIL = "2020-07-01 00:00:00"
# Feed banks and card networks whose handlers every card table should cover.
BANKS = ["ocbc", "dbs", "uob", "citi", "scb", "hsbc"]
NETWORKS = ["visa", "master", "amex", "unionpay"]


def outlet_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per outlet of each feed address, cut at its six-digit postal codes."""
    return explode_outlets(records(spark, root).select("promo_id", "address")) \
        .select("promo_id", "outlet_pos", "address")


def _outlets(spark: SparkSession, root: str) -> DataFrame:
    r = records(spark, root)
    return explode_outlets(r.withColumn("is_online", T.is_online(F.col("main"), F.col("subcategory"))))


def postal_extract(spark: SparkSession, root: str) -> DataFrame:
    """The postal code text after the last 'Singapore' of each outlet address."""
    return _outlets(spark, root).select("promo_id", "outlet_pos",
                                        T.postal_extract(F.col("address")).alias("postal_code"))


def postal_region(spark: SparkSession, root: str) -> DataFrame:
    """Sector, district and area names of each outlet from its postal code."""
    regions = read_dimension(spark, root, "regions")
    o = _outlets(spark, root).withColumn("postal_code", T.postal_extract(F.col("address")))
    return G.postal_region(o, regions).select(
        "promo_id", "outlet_pos", "postal_code", "sector", "district", "district_name",
        "general_location", "area")


# Outlets stated in SQL: Unicode white space as Java's (?U)\s sees it.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"
def _outlets_sql(source: str = "feed_records", keys: str = "promo_id") -> str:
    """WITH-list: outlets(keys, is_online, address, outlet_pos) and postal(+ postal_code)."""
    return _OUTLETS_TEMPLATE.replace("{source}", source).replace("{keys}", keys)


_OUTLETS_TEMPLATE = f"""
o_src AS (
  SELECT {{keys}}, is_online_src, address,
         CASE WHEN len(regexp_extract_all(address, '\\d{{6}}')) >= 2
              THEN list_filter(list_transform(regexp_extract_all(address, '(?s)(.*?\\d{{6}})', 1),
                                              lambda p: regexp_replace(p, '^{_WS}+|{_WS}+$', '', 'g')),
                               lambda p: p <> '')
              ELSE [address] END AS pieces
  FROM (SELECT {{keys}}, address,
               coalesce(contains(main, 'online'), false) OR coalesce(contains(subcategory, 'online'), false)
                 AS is_online_src
        FROM {{source}})),
outlets AS (
  SELECT {{keys}}, is_online_src AS is_online, unnest(pieces) AS address,
         CAST(unnest(range(1, len(pieces) + 1)) AS INTEGER) AS outlet_pos
  FROM o_src),
postal AS (
  SELECT *, CASE WHEN contains(address, 'Singapore')
                 THEN nullif(regexp_replace(string_split(address, 'Singapore')[-1],
                                            '^{_WS}+|{_WS}+$', '', 'g'), '') END AS postal_code
  FROM outlets)
"""

OUTLET_EXPLODE_SQL = f"""
WITH {_outlets_sql()}
SELECT promo_id, outlet_pos, address FROM outlets
"""

POSTAL_EXTRACT_SQL = f"""
WITH {_outlets_sql()}
SELECT promo_id, outlet_pos, postal_code FROM postal
"""

POSTAL_REGION_SQL = f"""
WITH {_outlets_sql()},
coded AS (
  SELECT promo_id, outlet_pos, is_online,
         CASE WHEN regexp_full_match(postal_code, '[0-9]+') THEN lpad(postal_code, CAST(greatest(6, length(postal_code)) AS INTEGER), '0')
              END AS postal_code
  FROM postal)
SELECT c.promo_id, c.outlet_pos, c.postal_code, substr(c.postal_code, 1, 2) AS sector,
       lpad(CAST(r.postal_district AS VARCHAR), CAST(greatest(2, length(CAST(r.postal_district AS VARCHAR))) AS INTEGER), '0') AS district,
       coalesce(r.postal_district_name, CASE WHEN c.postal_code IS NULL AND c.is_online THEN 'Online' END) AS district_name,
       coalesce(r.general_location, CASE WHEN c.postal_code IS NULL AND c.is_online THEN 'Online' END) AS general_location,
       coalesce(r.suggested_area, CASE WHEN c.postal_code IS NULL AND c.is_online THEN 'Online' END) AS area
FROM coded c LEFT JOIN regions r ON r.postal_sector = TRY_CAST(substr(c.postal_code, 1, 2) AS INTEGER)
"""


DEALS_PER_CATEGORY_AREA_SQL = f"""
WITH {FF._category_sql('std', '(SELECT DISTINCT * FROM feed_records)')},
{_outlets_sql('rec', 'rid, bank, promo_id')},
coded AS (
  SELECT rid, bank, promo_id, is_online,
         CASE WHEN regexp_full_match(postal_code, '[0-9]+')
              THEN lpad(postal_code, CAST(greatest(6, length(postal_code)) AS INTEGER), '0') END AS postal_code
  FROM postal),
located AS (
  SELECT c.rid, c.bank, c.promo_id,
         coalesce(r.suggested_area, CASE WHEN c.postal_code IS NULL AND c.is_online THEN 'Online' END) AS area
  FROM coded c LEFT JOIN regions r ON r.postal_sector = TRY_CAST(substr(c.postal_code, 1, 2) AS INTEGER))
SELECT k.category AS std_category, l.area, count(*) AS deals, count(DISTINCT (l.bank, l.promo_id)) AS promotions
FROM located l JOIN cat_std k ON k.rid = l.rid
GROUP BY k.category, l.area
"""


def deals_per_category_area(spark: SparkSession, root: str) -> DataFrame:
    """Outlet-level deals and distinct promotions per std category and suggested area."""
    r = records(spark, root)
    r = r.withColumn("_row", row_fingerprint(r))
    rules = read_dimension(spark, root, "category_rules")
    cats = read_dimension(spark, root, "categories")
    regions = read_dimension(spark, root, "regions")
    classified = K.classify(_rule_keys(r), rules, cats, "std", "std_category", _scored_text(r))
    outlets = explode_outlets(classified.withColumn(
        "is_online", T.is_online(F.col("main"), F.col("subcategory"))))
    located = G.postal_region(outlets.withColumn("postal_code", T.postal_extract(F.col("address"))), regions)
    # Records that landed twice count once; by now only short columns are left to compare.
    distinct = located.select("bank", "promo_id", "_row", "outlet_pos", "std_category", "area").distinct()
    return distinct.groupBy("std_category", "area").agg(
        F.count("*").alias("deals"),
        F.countDistinct("bank", "promo_id").alias("promotions"))


# -- current promotions and reports ----------------------------------------

def promotion_upsert(spark: SparkSession, root: str,
                     first_batch_until: str = FIRST_BATCH_UNTIL, state: str | None = None) -> DataFrame:
    """The current version of every promotion by (bank, promo_id), kept as a keyed table.

    ``state`` is a folder that outlives the run. The records are merged into the
    latest version of the table there, and the result becomes the next version.
    Records merged before change nothing, so a run may see them again. Without
    a version yet, or without ``state``, records landed before
    ``first_batch_until`` build the table and the rest are merged into it. The
    result equals reducing all records at once.
    """
    r = records(spark, root)
    early = F.col("landed_at") < F.to_timestamp(F.lit(first_batch_until))
    folder = state or run_folder(spark, "promotions")
    kept = read_latest(spark, folder)
    if kept is None:
        kept, r = write_next(current_promotions(r.where(early)), folder), r.where(~F.coalesce(early, F.lit(False)))
    return write_next(merge_promotions(kept, r), folder).drop("seen")


PROMOTION_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT * FROM feed_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bank, promo_id
                               ORDER BY landed_at DESC, terms DESC NULLS LAST) AS rn,
         min(landed_at) OVER (PARTITION BY bank, promo_id) AS first_landed_at,
         count(*) OVER (PARTITION BY bank, promo_id) AS versions
  FROM d)
SELECT bank, promo_id, merchant, terms, landed_at, first_landed_at, CAST(versions AS INTEGER) AS versions
FROM ranked WHERE rn = 1
"""


def network_mix_per_bank(spark: SparkSession, root: str) -> DataFrame:
    """Current promotions per bank and card network, with each network's share of the bank."""
    cur = current_promotions(records(spark, root))
    counts = cur.groupBy("bank", T.issuer_exclusivity(F.col("terms")).alias("network")) \
        .agg(F.count("*").alias("promotions"))
    total = F.sum("promotions").over(Window.partitionBy("bank"))
    return counts.withColumn("share", F.col("promotions") / total)


NETWORK_MIX_PER_BANK_SQL = f"""
WITH cur AS ({PROMOTION_UPSERT_SQL}),
c AS (SELECT bank, promo_id, {_COUNTS_SQL} FROM cur),
n AS (SELECT bank, {_NETWORK_SQL} AS network FROM c)
SELECT bank, network, count(*) AS promotions,
       count(*) / sum(count(*)) OVER (PARTITION BY bank) AS share
FROM n GROUP BY bank, network
"""


def merchant_deal_leaders(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The merchants with most current promotions in each bank; ties at the cut kept.

    The rank filter lets Spark keep only each partition's leading rows per bank
    before the per-bank shuffle (a window group limit), so a bank with many
    merchants does not send them all to one task.
    """
    cur = current_promotions(records(spark, root))
    counts = cur.groupBy("bank", T.merchant_key(F.col("merchant")).alias("merchant_compressed")) \
        .agg(F.count("*").alias("promotions"))
    rank = F.rank().over(Window.partitionBy("bank").orderBy(F.col("promotions").desc()))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)


MERCHANT_DEAL_LEADERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM feed_records),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bank, promo_id
                   ORDER BY landed_at DESC, terms DESC NULLS LAST) AS rn FROM d) WHERE rn = 1),
c AS (SELECT bank, replace(lower(merchant), ' ', '') AS merchant_compressed, count(*) AS promotions
      FROM cur GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY bank ORDER BY promotions DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20
"""


def late_feed_rows(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Distinct feed rows that landed more than ``days`` after their promotion started."""
    r = records(spark, root).dropDuplicates()
    start = D.standardize_date(F.col("start_date"))
    lag = F.datediff(F.to_date("landed_at"), F.col("start"))
    return r.select("promo_id", "landed_at", start.alias("start")) \
        .withColumn("lag_days", lag.cast("int")).where(F.col("lag_days") > days)


LATE_FEED_ROWS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM feed_records),
d AS (SELECT promo_id, landed_at, {FF._date_forms_sql('start_date', 's')} FROM r),
p AS (SELECT promo_id, landed_at, {FF._date_parse_sql('s')} AS start FROM d)
SELECT promo_id, landed_at, start, CAST(date_diff('day', start, CAST(landed_at AS DATE)) AS INTEGER) AS lag_days
FROM p WHERE date_diff('day', start, CAST(landed_at AS DATE)) > 30
"""


def dimension_checks(spark: SparkSession, root: str) -> DataFrame:
    """Problem counts of the fixed dimensions: sector and zone uniqueness, duplicate
    card rows and card handlers that no card carries.

    Raises ValueError when a sector or zone is repeated, as every lookup would
    then repeat deals."""
    regions = dimension_rows(spark, root, "regions")
    cards = dimension_rows(spark, root, "cards")
    venues = read_table(spark, root, "venues")
    sectors = regions.groupBy("postal_sector").count().where("count > 1") \
        .agg(F.count("*").alias("problems")).select(F.lit("regions_sector_unique").alias("check"), "problems")
    dup_cards = cards.groupBy(*cards.columns).count().where("count > 1") \
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("problems")) \
        .select(F.lit("cards_duplicate_rows").alias("check"), "problems")
    zones = venues.groupBy("zone").count().where("count > 1") \
        .agg(F.count("*").alias("problems")).select(F.lit("venues_zone_unique").alias("check"), "problems")
    handlers = spark.createDataFrame([(f"{b}_{n}",) for b in BANKS for n in NETWORKS], "deal_handler string")
    missing = handlers.join(cards.select("deal_handler").distinct(), "deal_handler", "left_anti") \
        .agg(F.count("*").alias("problems")).select(F.lit("handlers_without_card").alias("check"), "problems")
    out = sectors.unionByName(dup_cards).unionByName(zones).unionByName(missing)
    checks = out.withColumn("problems", F.col("problems").cast("long")) \
        .withColumn("passed", F.col("problems") == 0)
    require_unique_dimensions(checks)
    return checks


UNIQUENESS_CHECKS = ("regions_sector_unique", "venues_zone_unique")


def require_unique_dimensions(checks: DataFrame) -> None:
    """Stop the run when a uniqueness check of the dimensions fails."""
    failed = checks.where(F.col("check").isin(*UNIQUENESS_CHECKS) & ~F.col("passed")) \
        .select("check").collect()
    if failed:
        raise ValueError("dimension uniqueness failed: " + ", ".join(r["check"] for r in failed))


DIMENSION_CHECKS_SQL = """
SELECT 'regions_sector_unique' AS "check", count(*) AS problems, count(*) = 0 AS passed
  FROM (SELECT postal_sector FROM regions GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'cards_duplicate_rows', coalesce(sum(n - 1), 0)::BIGINT, coalesce(sum(n - 1), 0) = 0
  FROM (SELECT count(*) AS n FROM cards
        GROUP BY card_type, issuer, bank, ccbuddy_card_name, singsaver_card_name, card_name, deal_handler
        HAVING count(*) > 1)
UNION ALL
SELECT 'venues_zone_unique', count(*), count(*) = 0
  FROM (SELECT zone FROM venues GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'handlers_without_card', count(*), count(*) = 0
  FROM (SELECT b || '_' || n AS h
        FROM (VALUES ('ocbc'), ('dbs'), ('uob'), ('citi'), ('scb'), ('hsbc')) b(b),
             (VALUES ('visa'), ('master'), ('amex'), ('unionpay')) n(n)) hs
  WHERE h NOT IN (SELECT deal_handler FROM cards)
"""


# -- cards and ids ----------------------------------------------------------

def _card_fanout(spark: SparkSession, root: str) -> DataFrame:
    r = records(spark, root)
    cards = read_dimension(spark, root, "cards").distinct() \
        .select(F.col("deal_handler").alias("_handler"), "card_type", "issuer",
                F.col("card_name").alias("_card_name"))
    deals = r.withColumn("deal_handler", T.card_handler(F.col("bank"), T.issuer_exclusivity(F.col("terms"))))
    return deals.join(cards, F.col("deal_handler") == F.col("_handler"), "left") \
        .drop("_handler").withColumnRenamed("_card_name", "card_name")


def card_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Each deal repeated for every distinct card of its handler; unmatched deals kept."""
    return _card_fanout(spark, root).select("promo_id", "deal_handler", "card_type", "issuer", "card_name")


CARD_FANOUT_SQL = f"""
WITH c AS (SELECT promo_id, bank, {_COUNTS_SQL} FROM feed_records),
d AS (SELECT promo_id, bank || '_' || {_NETWORK_SQL} AS deal_handler FROM c),
k AS (SELECT DISTINCT * FROM cards)
SELECT d.promo_id, d.deal_handler, k.card_type, k.issuer, k.card_name
FROM d LEFT JOIN k ON d.deal_handler = k.deal_handler
"""


def deal_ids(spark: SparkSession, root: str, run_ts: str = RUN_TS) -> DataFrame:
    """Ids 'sg_<bank>_<epoch seconds>_<n>' numbered densely over all card rows."""
    r = records(spark, root)
    rows = _card_fanout(spark, root).withColumn("_fp", row_fingerprint(r, r.columns))
    # Bank and the record's fingerprint come last, so rows that tie on the
    # stated order still get the same ids on every rerun.
    order = [F.col(c).asc_nulls_first()
             for c in ("promo_id", "landed_at", "card_type", "issuer", "card_name", "bank", "_fp")]
    narrow = rows.select("promo_id", "landed_at", "card_type", "issuer", "card_name", "bank", "_fp")
    numbered = with_dense_index(narrow, order, "n")
    epoch = F.unix_timestamp(F.to_timestamp(F.lit(run_ts)))
    return numbered.select("promo_id", "card_name", F.concat_ws(
        "_", F.lit("sg"), F.col("bank"), epoch.cast("string"), F.col("n").cast("string")).alias("deal_id"))


DEAL_IDS_SQL = f"""
WITH c AS (SELECT promo_id, bank, landed_at, {_COUNTS_SQL} FROM feed_records),
d AS (SELECT promo_id, bank, landed_at, bank || '_' || {_NETWORK_SQL} AS deal_handler FROM c),
k AS (SELECT DISTINCT * FROM cards),
f AS (SELECT d.promo_id, d.bank, d.landed_at, k.card_type, k.issuer, k.card_name
      FROM d LEFT JOIN k ON d.deal_handler = k.deal_handler)
SELECT promo_id, card_name,
       'sg_' || bank || '_' || CAST(epoch(TIMESTAMP '{RUN_TS}') AS BIGINT) || '_' ||
       (row_number() OVER (ORDER BY promo_id NULLS FIRST, landed_at NULLS FIRST, card_type NULLS FIRST,
                                    issuer NULLS FIRST, card_name NULLS FIRST) - 1) AS deal_id
FROM f
"""


# -- merchant cache -----------------------------------------------------------

def _cache(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "merchant_cache")


def uncached_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct feed merchant texts the cache does not hold yet, with first appearance."""
    return CA.uncached_merchants(records(spark, root), _cache(spark, root))


UNCACHED_MERCHANTS_SQL = """
SELECT merchant, min(landed_at) AS first_landed_at,
       arg_min(promo_id, (landed_at, promo_id)) AS first_promo_id
FROM feed_records
WHERE merchant IS NOT NULL AND merchant NOT IN (SELECT merchant_name FROM merchant_cache)
GROUP BY merchant
"""


def merchant_ids(spark: SparkSession, root: str) -> DataFrame:
    """New merchant ids continuing after the cache's highest, in order of first appearance."""
    return CA.new_merchant_ids(records(spark, root), _cache(spark, root)).select("merchant", "merchant_id")


MERCHANT_IDS_SQL = UNCACHED_MERCHANTS_SQL.join(["WITH u AS (", """)
SELECT merchant, (SELECT coalesce(max(merchant_id), 0) FROM merchant_cache)
       + row_number() OVER (ORDER BY first_landed_at, first_promo_id, merchant) AS merchant_id
FROM u
"""])


def merchant_cache_update(spark: SparkSession, root: str, cached_at: str = RUN_TS,
                          state: str | None = None) -> DataFrame:
    """Insert-only cache update written as a new snapshot, read back for reporting.

    ``state`` is a folder that outlives the run: the update starts from the
    latest snapshot there and adds the next. The first run, and one without
    ``state``, starts from the landed cache.
    """
    folder = state or run_folder(spark, "merchant-cache")
    cache = read_latest(spark, folder) or _cache(spark, root)
    snap = write_next(CA.update_cache(cache, records(spark, root), cached_at), folder)
    old = cache.select("merchant_name").withColumn("_old", F.lit(True))
    return snap.join(old, "merchant_name", "left").select(
        "merchant_name", "merchant_id", F.col("_old").isNull().alias("is_new"),
        F.size("stores").cast("int").alias("n_stores"))


MERCHANT_CACHE_UPDATE_SQL = f"""
WITH ids AS ({MERCHANT_IDS_SQL})
SELECT merchant_name, merchant_id, false AS is_new, CAST(len(stores) AS INTEGER) AS n_stores FROM merchant_cache
UNION ALL
SELECT merchant AS merchant_name, merchant_id, true AS is_new, 0 AS n_stores FROM ids
"""


def cache_store_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per cached candidate store with its postal district."""
    regions = read_dimension(spark, root, "regions")
    rows = CA.store_rows(_cache(spark, root))
    return G.postal_region_strict(rows, regions).select(
        "merchant_id", "store_id", "merchant_name", "google_name", "flag", "postal_code", "postal_district")


CACHE_STORE_ROWS_SQL = """
WITH s AS (SELECT merchant_id, merchant_name, unnest(stores, recursive := true) FROM merchant_cache)
SELECT s.merchant_id, s.store_id, s.merchant_name, s.google_name, s.flag, s.postal_code, r.postal_district
FROM s LEFT JOIN regions r
  ON length(s.postal_code) = 6 AND regexp_matches(s.postal_code, '^[0-9]{2}')
 AND TRY_CAST(substr(s.postal_code, 1, 2) AS INTEGER) = r.postal_sector
"""


def postal_region_strict(spark: SparkSession, root: str) -> DataFrame:
    """Region of each cached store from a postal code of exactly six characters."""
    regions = read_dimension(spark, root, "regions")
    rows = CA.store_rows(_cache(spark, root))
    return G.postal_region_strict(rows, regions).select(
        "merchant_id", "store_id", "postal_sector", "postal_district", "postal_district_name",
        "general_location", "suggested_area")


POSTAL_REGION_STRICT_SQL = """
WITH s AS (SELECT merchant_id, unnest(stores, recursive := true) FROM merchant_cache)
SELECT s.merchant_id, s.store_id, r.postal_sector, r.postal_district, r.postal_district_name,
       r.general_location, r.suggested_area
FROM s LEFT JOIN regions r
  ON length(s.postal_code) = 6 AND regexp_matches(s.postal_code, '^[0-9]{2}')
 AND TRY_CAST(substr(s.postal_code, 1, 2) AS INTEGER) = r.postal_sector
"""


def candidate_filter(spark: SparkSession, root: str) -> DataFrame:
    """The usable (flag 0 or 1) stores of the merchant cache."""
    return CA.usable_stores(_cache(spark, root)).select("merchant_id", "store_id", "google_name", "flag")


CANDIDATE_FILTER_SQL = """
SELECT merchant_id, store_id, google_name, flag
FROM (SELECT merchant_id, unnest(stores, recursive := true) FROM merchant_cache)
WHERE flag <= 1
"""
