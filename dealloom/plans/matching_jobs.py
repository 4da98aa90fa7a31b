"""Store matching jobs: search candidates, scores, flags and deal-to-store fan-out.

Place lookups and reverse geocoding run as joins over landed tables rather
than one service call per merchant: search responses, a places directory, the
merchant cache and a gazetteer of postal points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealloom.functions import text as T
from dealloom.operators import cache as CA
from dealloom.operators import classify as K
from dealloom.operators import geo as G
from dealloom.operators import matching as M
from dealloom.operators.outlets import expand_zones, explode_outlets
from dealloom.operators.promotions import row_fingerprint
from dealloom.plans import feed_reports as FR
from dealloom.plans.feed_fields import _rule_keys, _scored_text, records
from dealloom.session import run_folder
from dealloom.sources import pages as PG
from dealloom.sources import search as S
from dealloom.sources.tables import read_dimension, read_table, within_bound
from dealloom.sources.versions import read_latest, write_next


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_responses")


def place_candidates(spark: SparkSession, root: str) -> DataFrame:
    """One candidate row per search result, in page order."""
    return S.candidates(_responses(spark, root))


def candidate_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Wholly equal results of a merchant counted once, at their last position."""
    return M.dedup_candidates(S.candidates(_responses(spark, root))).select(
        "merchant_name", "page_no", "pos", "name", "vicinity", "place_ref")


def _numbered(spark: SparkSession, root: str) -> DataFrame:
    return M.number_stores(M.dedup_candidates(S.candidates(_responses(spark, root))))


def store_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's distinct candidates numbered from 1 in page order."""
    return _numbered(spark, root).select("merchant_name", "store_id", "place_ref")


def pair_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Name similarity of merchant and candidate for every numbered candidate."""
    return M.name_scores(_numbered(spark, root)).select("merchant_name", "store_id", "corr_name")


def accepted_types(spark: SparkSession, root: str, names: DataFrame | None = None) -> DataFrame:
    """(merchant, accepted) place types from the std category of the merchant's first feed row.

    Only one row per merchant is classified: the first by (landed_at, promo_id),
    with the rest of the row breaking ties. ``names`` (one column of merchant
    names) limits the work to the merchants a caller needs.
    """
    r = records(spark, root).where(F.col("merchant").isNotNull())
    if names is not None:
        wanted = names.select(F.col(names.columns[0]).alias("merchant")).distinct()
        r = r.join(wanted, "merchant", "left_semi")
    cols = ["promo_id", "bank", "main", "subcategory", "long_promo", "terms"]
    first = r.groupBy("merchant").agg(F.min(F.struct("landed_at", *cols)).alias("f")) \
        .select("merchant", *[F.col(f"f.{c}").alias(c) for c in cols])
    rules = read_dimension(spark, root, "category_rules")
    cats = read_dimension(spark, root, "categories")
    classified = K.classify(_rule_keys(first), rules, cats, "std", "std_category", _scored_text(first))
    return K.join_place_types(classified, cats, "std_category") \
        .select("merchant", F.col("google_type").alias("accepted"))


def candidate_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each numbered candidate flagged good (0), weak (1) or rejected (2)."""
    numbered = _numbered(spark, root)
    scored = M.name_scores(numbered)
    acc = accepted_types(spark, root, numbered.select("merchant_name")).withColumnRenamed("merchant", "_m")
    joined = scored.join(acc, F.col("merchant_name") == F.col("_m"), "left")
    return joined.select("merchant_name", "store_id", M.candidate_flag(
        F.col("corr_name"), F.col("types"), F.col("accepted"), F.col("lat"), F.col("lng")).alias("flag"))


def search_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: landed pages, failed pages and distinct usable candidates."""
    p = S.parsed(_responses(spark, root))
    pages = p.groupBy("merchant_name").agg(
        F.countDistinct("page_no").cast("int").alias("pages"),
        F.count_distinct(F.when(S.failed_page(p), F.col("page_no"))).cast("int").alias("failed_pages"))
    results = M.dedup_candidates(S.candidates(_responses(spark, root))) \
        .groupBy("merchant_name").agg(F.count("*").cast("int").alias("results"))
    return pages.join(results, "merchant_name", "left") \
        .select("merchant_name", "pages", "failed_pages",
                F.coalesce("results", F.lit(0)).cast("int").alias("results"))


# Search responses stated in SQL with DuckDB's JSON functions.
_CANDIDATES_SQL = """
d AS (SELECT DISTINCT merchant_name, page_no, body FROM search_responses),
j AS (SELECT merchant_name, page_no, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS js FROM d),
res AS (SELECT merchant_name, page_no, CAST(json_extract(js, '$.results') AS JSON[]) AS rs
        FROM j WHERE json_type(js, '$.results') = 'ARRAY'),
x AS (SELECT merchant_name, page_no, unnest(rs) AS r, unnest(range(0, len(rs))) AS pos FROM res),
cand AS (
  SELECT merchant_name, page_no, CAST(pos AS INTEGER) AS pos,
         json_extract_string(r, '$.name') AS name, json_extract_string(r, '$.vicinity') AS vicinity,
         CAST(json_extract(r, '$.types') AS VARCHAR[]) AS types,
         json_extract_string(r, '$.place_id') AS place_ref,
         CAST(json_extract(r, '$.geometry.location.lat') AS DOUBLE) AS lat,
         CAST(json_extract(r, '$.geometry.location.lng') AS DOUBLE) AS lng
  FROM x),
dedup AS (
  SELECT merchant_name, last.page_no AS page_no, last.pos AS pos, name, vicinity, types, place_ref, lat, lng
  FROM (SELECT merchant_name, name, vicinity, types, place_ref, lat, lng,
               max({'page_no': page_no, 'pos': pos}) AS last
        FROM cand GROUP BY merchant_name, name, vicinity, types, place_ref, lat, lng))
"""

PLACE_CANDIDATES_SQL = f"""
WITH {_CANDIDATES_SQL}
SELECT * FROM cand
"""

CANDIDATE_DEDUP_SQL = f"""
WITH {_CANDIDATES_SQL}
SELECT merchant_name, page_no, pos, name, vicinity, place_ref FROM dedup
"""

STORE_IDS_SQL = f"""
WITH {_CANDIDATES_SQL}
SELECT merchant_name,
       CAST(row_number() OVER (PARTITION BY merchant_name ORDER BY page_no, pos, place_ref NULLS FIRST,
                               name NULLS FIRST, vicinity NULLS FIRST, lat NULLS FIRST, lng NULLS FIRST,
                               types NULLS FIRST) AS INTEGER) AS store_id,
       place_ref
FROM dedup
"""

SEARCH_COVERAGE_SQL = f"""
WITH {_CANDIDATES_SQL},
pg AS (
  SELECT merchant_name, CAST(count(DISTINCT page_no) AS INTEGER) AS pages,
         CAST(count(DISTINCT CASE WHEN js IS NULL OR coalesce(json_extract_string(js, '$.status'), '') <> 'OK'
                                  THEN page_no END) AS INTEGER) AS failed_pages
  FROM j GROUP BY merchant_name),
rc AS (SELECT merchant_name, count(*) AS results FROM dedup GROUP BY merchant_name)
SELECT pg.merchant_name, pages, failed_pages, CAST(coalesce(rc.results, 0) AS INTEGER) AS results
FROM pg LEFT JOIN rc ON rc.merchant_name = pg.merchant_name
"""

def merchant_store_resolution(spark: SparkSession, root: str, cached_at: str = FR.RUN_TS,
                              max_distance_m: float | None = None, state: str | None = None) -> DataFrame:
    """The next merchant cache snapshot, with stores for the feed merchants it lacked.

    Each new name's landed search results become its candidate stores: wholly
    equal results counted once, numbered in page order, scored against the
    name, flagged against the place types of the merchant's category, and given
    the postal code of the nearest gazetteer point. Old entries keep their ids
    and stores. With ``state``, a folder that outlives the run, the latest
    snapshot there is the cache to extend (the landed cache in the first run)
    and the result becomes its next version.
    """
    folder = state or run_folder(spark, "merchant-cache")
    cache = read_latest(spark, folder) or read_table(spark, root, "merchant_cache")
    feed = records(spark, root)
    new_names = CA.uncached_merchants(feed, cache).select(F.col("merchant").alias("merchant_name"))
    cands = S.candidates(_responses(spark, root)).join(new_names, "merchant_name", "left_semi")
    scored = M.name_scores(M.number_stores(M.dedup_candidates(cands)))
    acc = accepted_types(spark, root, new_names).withColumnRenamed("merchant", "_m")
    flagged = scored.join(acc, F.col("merchant_name") == F.col("_m"), "left").withColumn(
        "flag", M.candidate_flag(F.col("corr_name"), F.col("types"), F.col("accepted"), F.col("lat"), F.col("lng")))
    gaz = read_table(spark, root, "gazetteer")
    located = G.nearest_postal_code(
        flagged.withColumnRenamed("lat", "latitude").withColumnRenamed("lng", "longitude"), gaz,
        max_distance_m, broadcast_gazetteer=within_bound(spark, root, "gazetteer"))
    stores = located.select("merchant_name", "store_id", F.col("name").alias("google_name"),
                            F.col("vicinity").alias("google_address"), "latitude", "longitude",
                            "corr_name", "flag", F.col("geocoded_code").alias("postal_code"))
    return write_next(CA.update_cache_with_stores(cache, feed, stores, cached_at), folder)


# -- deals against cached stores ------------------------------------------------

def _feed_outlets(spark: SparkSession, root: str) -> DataFrame:
    return explode_outlets(records(spark, root).select("promo_id", "merchant", "address"))


def _cached_stores(spark: SparkSession, root: str) -> DataFrame:
    return CA.store_rows(read_table(spark, root, "merchant_cache"))


def store_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Each feed outlet repeated for every usable store of its merchant."""
    rows = M.fan_out_stores(_feed_outlets(spark, root), _cached_stores(spark, root))
    return rows.select("promo_id", "outlet_pos", "store_id", F.col("store_flag").alias("flag"))


STORE_FANOUT_SQL = f"""
WITH {FR._outlets_sql('feed_records', 'promo_id, merchant')},
s AS (SELECT merchant_name, unnest(stores, recursive := true) FROM merchant_cache),
u AS (SELECT merchant_name, store_id, flag FROM s WHERE flag <= 1)
SELECT o.promo_id, o.outlet_pos, u.store_id, coalesce(u.flag, 2) AS flag
FROM outlets o LEFT JOIN u ON u.merchant_name = o.merchant
"""


def _best_address(spark: SparkSession, root: str) -> DataFrame:
    return M.best_address(
        _feed_outlets(spark, root).select("promo_id", "outlet_pos", "merchant", "address"),
        _cached_stores(spark, root).select("merchant_name", "store_id", "flag", "google_address"))


def best_address(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose address best matches each feed outlet's address, marked."""
    return _best_address(spark, root).select(
        "promo_id", "outlet_pos", "store_id", "corr_address", "true_address", "weak")


def flag_merge(spark: SparkSession, root: str) -> DataFrame:
    """The deal's flag combined with the store match flag."""
    return _best_address(spark, root).select(
        "promo_id", "outlet_pos", "store_id", M.merge_flags(F.col("store_flag"), F.col("weak")).alias("flag"))


def location_routing(spark: SparkSession, root: str) -> DataFrame:
    """Route feed outlets and airport offer zones to the online, located or lookup branch."""
    r = records(spark, root)
    # The fingerprint stands for the whole record, so repeated landings are found on few columns.
    distinct = r.select("bank", "promo_id", row_fingerprint(r).alias("_row"), "merchant", "address",
                        T.is_online(F.col("main"), F.col("subcategory")).alias("is_online")).distinct()
    feed = explode_outlets(distinct).select(
        F.concat_ws(":", F.lit("feed"), "bank", F.col("promo_id").cast("string"),
                    F.hex(F.col("_row")), F.col("outlet_pos").cast("string")).alias("deal_key"),
        F.col("merchant").alias("merchant_name"), "address", "is_online",
        F.lit(None).cast("double").alias("latitude"))
    venues = read_dimension(spark, root, "venues")
    zones = G.join_venues(expand_zones(PG.offers(read_table(spark, root, "web_pages"))), venues)
    listing = zones.select(
        F.concat_ws(":", F.lit("listing"), F.col("page_id").cast("string"),
                    F.col("offer_pos").cast("string"), F.col("zone_pos").cast("string")).alias("deal_key"),
        F.col("merchant").alias("merchant_name"), "address",
        F.lit(False).alias("is_online"), "latitude")
    deals = feed.unionByName(listing)
    route = M.route(F.col("is_online"), F.col("latitude"))
    direct = route.isin("online", "located")
    return deals.select(
        "deal_key", route.alias("route"),
        F.when(direct, F.col("merchant_name")).alias("google_name"),
        F.when(route == "located", F.col("address")).alias("google_address"),
        F.when(direct, F.lit(True)).alias("true_address"))


# -- spatial replacements of web lookups ---------------------------------------

def reverse_geocode(spark: SparkSession, root: str, max_distance_m: float | None = None) -> DataFrame:
    """Cached stores with a postal code resolved from the nearest gazetteer point
    when their own code is not six characters."""
    stores = _cached_stores(spark, root).select(
        "merchant_id", "store_id", "latitude", "longitude", "postal_code")
    gaz = read_table(spark, root, "gazetteer")
    located = G.nearest_postal_code(stores, gaz, max_distance_m,
                                    broadcast_gazetteer=within_bound(spark, root, "gazetteer"))
    known = F.length(F.col("postal_code")) == 6
    return located.select(
        "merchant_id", "store_id", "latitude", "longitude", "postal_code", "geocoded_code",
        "geocoded_distance_m",
        F.when(known, F.col("postal_code")).otherwise(F.col("geocoded_code")).alias("resolved_code"))


def nearby_place_join(spark: SparkSession, root: str) -> DataFrame:
    """Up to 60 places near the search centre that share a name token with each feed merchant."""
    merchants = records(spark, root).select("merchant").where(F.col("merchant").isNotNull())
    places = read_table(spark, root, "places")
    return G.nearby_places(merchants, places)
