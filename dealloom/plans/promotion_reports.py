"""Reports on promotions as they are now and as they have changed.

Banks send a promotion again whenever its record changes. The reports count each
promotion once, by the record that is current, so resends weigh nothing. What a
report counts is aggregated before it meets cards, days or rules, which are small
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealloom.functions import captions as C
from dealloom.functions import dates as D
from dealloom.functions import text as T
from dealloom.operators import cache as CA
from dealloom.operators import classify as K
from dealloom.operators.nearest import nearest_sites
from dealloom.operators.promotions import RECORD_COLUMNS, latest_records, promotion_versions
from dealloom.plans import feed_fields as FF
from dealloom.plans.feed_fields import _COUNTS_SQL, _NETWORK_SQL, _rule_keys, _scored_text, records
from dealloom.session import checkpoint_root
from dealloom.sources.tables import dimension_rows, read_dimension, read_table

_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in ["landed_at", "terms", *RECORD_COLUMNS])
# The current record of each promotion.
_LATEST_SQL = f"""(SELECT * FROM feed_records
  QUALIFY row_number() OVER (PARTITION BY bank, promo_id ORDER BY {_TIES}) = 1)"""


def promotion_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each promotion, the time in which it was current and what changed."""
    return promotion_versions(records(spark, root)).select(
        "bank", "promo_id", "version", "valid_from", "valid_to", "is_current", "changed", "merchant", "terms")


_CHANGES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END"
                     for c in RECORD_COLUMNS if c not in ("bank", "promo_id", "landed_at"))

PROMOTION_HISTORY_SQL = f"""
WITH landed AS (SELECT * FROM feed_records
  QUALIFY row_number() OVER (PARTITION BY bank, promo_id, landed_at ORDER BY {_TIES}) = 1),
compared AS (
  SELECT bank, promo_id, merchant, terms, landed_at, row_number() OVER w = 1 AS first,
         list_filter([{_CHANGES}], lambda c: c IS NOT NULL) AS changes
  FROM landed WINDOW w AS (PARTITION BY bank, promo_id ORDER BY landed_at)),
started AS (SELECT * FROM compared WHERE first OR len(changes) > 0)
SELECT bank, promo_id, CAST(row_number() OVER w AS INTEGER) AS version, landed_at AS valid_from,
       lead(landed_at) OVER w AS valid_to, lead(landed_at) OVER w IS NULL AS is_current,
       CASE WHEN first THEN [] ELSE changes END AS changed, merchant, terms
FROM started WINDOW w AS (PARTITION BY bank, promo_id ORDER BY landed_at)
"""


def current_promotions(spark: SparkSession, root: str) -> DataFrame:
    """The current record of each promotion with its ``std_category``, ``start`` and ``end``."""
    r = _rule_keys(latest_records(records(spark, root)))
    classified = K.classify(r, read_dimension(spark, root, "category_rules"), read_dimension(spark, root, "categories"),
                            "std", "std_category", _scored_text(r))
    dated = classified.withColumn("validity", D.validity_dates(F.col("start_date"), F.col("end_date"), F.col("terms")))
    return dated.select("*", "validity.start", "validity.end").drop("validity")


def running_deals_calendar(spark: SparkSession, root: str) -> DataFrame:
    """For each day of the feed and category: the promotions running, starting and ending.

    Promotions are counted by the days on which they start and end; running sums
    over the calendar then give those that run. No promotion is repeated for its days.
    """
    first, last = F.min(F.to_date("landed_at")).alias("first"), F.max(F.to_date("landed_at")).alias("last")
    landed = records(spark, root).agg(first, last)
    runs = current_promotions(spark, root).where("start is null or end is null or start <= end")
    # An open start lies before any calendar, and an open end never comes.
    dated = runs.select("std_category", F.coalesce("start", F.lit("0001-01-01").cast("date")).alias("start"), "end")
    events = dated.select("std_category", F.stack(F.lit(2), F.col("start"), F.lit(1), F.col("end"), F.lit(-1)).alias("day", "change"))
    # What happened before the calendar counts on its first day, but neither as a start nor as an end.
    begin = landed.select("first").scalar()
    within = F.col("day") >= begin
    counted = events.where("day is not null").groupBy("std_category", F.greatest("day", begin).alias("day")).agg(
        F.sum("change").alias("change"), F.count_if(within & (F.col("change") > 0)).alias("starting"),
        F.count_if(within & (F.col("change") < 0)).alias("ending"))
    # One row per category and day with a change, so small whatever the number of promotions.
    checkpoint_root(spark)
    counted = counted.checkpoint()
    calendar = F.sequence(begin, landed.select("last").scalar())
    days = counted.select("std_category").distinct().select("std_category", F.explode(calendar).alias("day"))
    table = days.join(counted, ["day", "std_category"], "left").fillna(0, ["change", "starting", "ending"])
    so_far = Window.partitionBy("std_category").orderBy("day")
    # A promotion still runs on the day on which it ends.
    running = F.sum("change").over(so_far) + F.col("ending")
    return table.select("day", "std_category", running.alias("running"), "starting", "ending").where("running > 0")


_CURRENT_SQL = f"""
{FF._category_sql('std', _LATEST_SQL)},
m AS (
  SELECT rid, start_date, end_date,
         coalesce(contains(terms, 'booking period'), false) OR coalesce(contains(terms, 'stay period'), false) AS period,
         regexp_extract_all(terms, '\\d{{1,2}} [ADFJMNOS]\\w* \\d{{4}}') AS found
  FROM rec),
s AS (
  SELECT rid,
         CASE WHEN period OR coalesce(len(found), 0) NOT IN (1, 2) THEN start_date
              WHEN len(found) = 1 THEN NULL ELSE found[1] END AS start_src,
         CASE WHEN period OR coalesce(len(found), 0) NOT IN (1, 2) THEN end_date
              WHEN len(found) = 1 THEN found[1] ELSE found[2] END AS end_src
  FROM m),
d AS (SELECT rid, {FF._date_forms_sql('start_src', 's')}, {FF._date_forms_sql('end_src', 'e')} FROM s),
current AS (
  SELECT rec.*, cat_std.category AS std_category, {FF._date_parse_sql('s')} AS start, {FF._date_parse_sql('e')} AS "end"
  FROM rec JOIN cat_std ON cat_std.rid = rec.rid JOIN d ON d.rid = rec.rid)
"""

RUNNING_DEALS_CALENDAR_SQL = f"""
WITH {_CURRENT_SQL},
days AS (SELECT CAST(unnest(generate_series(min(CAST(landed_at AS DATE)), max(CAST(landed_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
         FROM feed_records)
SELECT day, std_category, count(*) AS running, count(*) FILTER (start = day) AS starting,
       count(*) FILTER ("end" = day) AS ending
FROM days JOIN current ON coalesce(start <= day, true) AND coalesce("end" >= day, true)
GROUP BY day, std_category
"""


def _with_handler(promotions: DataFrame) -> DataFrame:
    return promotions.withColumn("handler", T.card_handler(F.col("bank"), T.issuer_exclusivity(F.col("terms"))))


def card_reach(spark: SparkSession, root: str) -> DataFrame:
    """Promotions and merchants that each card opens per category, and the card's rank there.

    A merchant may have promotions of several handlers, and a card may take part in
    several. So merchants are first counted by the set of their handlers; only
    these few counts are matched with the cards.
    """
    promotions = _with_handler(current_promotions(spark, root)).groupBy(
        "std_category", T.merchant_key(F.col("merchant")).alias("merchant"), "handler").agg(F.count("*").alias("n"))
    sets = promotions.groupBy("std_category", "merchant").agg(
        F.array_sort(F.collect_list(F.struct("handler", "n"))).alias("own"))
    handlers = F.transform("own", lambda h: h["handler"])
    # Promotions add up per handler; each merchant counts once for a set.
    counted = sets.groupBy("std_category", handlers.alias("handlers")).agg(F.count("*").alias("merchants"))
    per_handler = promotions.groupBy("std_category", "handler").agg(F.sum("n").alias("promotions"))

    card = ["bank", "card_type", "issuer", "card_name"]
    cards = dimension_rows(spark, root, "cards").select(*card, F.col("deal_handler").alias("handler")).distinct()
    opened = cards.join(per_handler, "handler").groupBy(*card, "std_category").agg(F.sum("promotions").alias("promotions"))
    reached = (cards.join(counted.select("*", F.explode("handlers").alias("handler")), "handler")
               .select(*card, "std_category", "handlers", "merchants").distinct()
               .groupBy(*card, "std_category").agg(F.sum("merchants").alias("merchants")))
    rank = F.rank().over(Window.partitionBy("std_category").orderBy(F.desc("promotions")))
    return opened.join(reached, [*card, "std_category"]).withColumn("rank", rank)


CARD_REACH_SQL = f"""
WITH {_CURRENT_SQL},
c AS (SELECT *, {_COUNTS_SQL} FROM current),
h AS (SELECT std_category, bank, promo_id, replace(lower(merchant), ' ', '') AS merchant,
             bank || '_' || {_NETWORK_SQL} AS handler FROM c),
k AS (SELECT DISTINCT bank, card_type, issuer, card_name, deal_handler FROM cards),
r AS (SELECT k.bank, k.card_type, k.issuer, k.card_name, h.std_category, count(DISTINCT (h.bank, h.promo_id)) AS promotions,
             count(DISTINCT h.merchant) AS merchants
      FROM k JOIN h ON h.handler = k.deal_handler GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY std_category ORDER BY promotions DESC) AS INTEGER) AS rank FROM r
"""


def cross_bank_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offers with the same wording that several banks run at the same merchant."""
    offers = _with_handler(latest_records(records(spark, root))).select(
        "bank", "handler", T.merchant_key(F.col("merchant")).alias("merchant_compressed"),
        C.promotion_analytic(F.col("short_promo")).alias("promotion_analytic"))
    return (offers.where("promotion_analytic <> ''").groupBy("merchant_compressed", "promotion_analytic")
            .agg(F.array_sort(F.collect_set("bank")).alias("banks"), F.array_sort(F.collect_set("handler")).alias("handlers"),
                 F.count("*").alias("promotions"))
            .where(F.size("banks") > 1))


CROSS_BANK_OFFERS_SQL = f"""
WITH c AS (SELECT *, {_COUNTS_SQL} FROM {_LATEST_SQL}),
s1 AS (SELECT bank, replace(lower(merchant), ' ', '') AS merchant_compressed, bank || '_' || {_NETWORK_SQL} AS handler,
              {FF._one_for_one_sql('short_promo')} AS c FROM c),
s2 AS (SELECT * REPLACE ({FF._currency_sql('c')} AS c) FROM s1),
s3 AS (SELECT * REPLACE ({FF._dining_sql('c')} AS c) FROM s2),
s4 AS (SELECT * REPLACE ({FF._phrases_sql('c')} AS c) FROM s3),
s5 AS (SELECT * REPLACE ({FF._thresholds_sql('c')} AS c) FROM s4)
SELECT merchant_compressed, c AS promotion_analytic, list_sort(list(DISTINCT bank)) AS banks,
       list_sort(list(DISTINCT handler)) AS handlers, count(*) AS promotions
FROM s5 WHERE c <> '' GROUP BY ALL HAVING count(DISTINCT bank) > 1
"""


def category_rule_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per bank category: its rule, if any, and how far the keywords of its promotions agree with it."""
    r = _rule_keys(latest_records(records(spark, root)))
    categories = read_dimension(spark, root, "categories")
    best = K.best_category(F.col("scores"))
    scored = K.with_keyword_scores(r, _scored_text(r), categories, "std", "scores").select(
        "rule_bank", "rule_key", F.when(best["score"] > 0, best["category"]).alias("found"))
    counted = scored.groupBy("rule_bank", "rule_key", "found").agg(F.count("*").alias("n"))
    ranks = categories.where("scheme = 'std'").select(F.col("category").alias("found"), F.col("category_rank").alias("place"))
    ruled = K.join_rules(counted.join(ranks, "found", "left"), read_dimension(spark, root, "category_rules"), "std")
    known = F.col("found").isNotNull()
    agreed = F.sum(F.when(F.col("found") == F.col("rule_category"), F.col("n")).otherwise(0))
    scored_n = F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0))
    return ruled.groupBy("rule_bank", "rule_key", "rule_matched", "rule_category", "use_keywords").agg(
        F.sum("n").alias("promotions"), scored_n.alias("scored"),
        F.max_by("found", F.when(known, F.struct("n", -F.col("place")))).alias("keyword_category"),
        F.when(F.col("rule_category").isNotNull() & (scored_n > 0), agreed / scored_n).alias("agreement")).select(
        "rule_bank", "rule_key", "promotions", "rule_matched", "rule_category", "use_keywords", "scored",
        "keyword_category", "agreement")


CATEGORY_RULE_GAPS_SQL = f"""
WITH {FF._category_sql('std', _LATEST_SQL)},
p AS (SELECT k.rule_bank, k.rule_key, r.rule_matched, r.rule_category, r.use_keywords,
             CASE WHEN b.score > 0 THEN b.category END AS found
      FROM keys k JOIN ruled_std r ON r.rid = k.rid JOIN kwbest_std b ON b.rid = k.rid),
n AS (SELECT rule_bank, rule_key, found, category_rank, count(*) AS n
      FROM p JOIN categories c ON c.category = found AND c.scheme = 'std' GROUP BY ALL),
f AS (SELECT *, row_number() OVER (PARTITION BY rule_bank, rule_key ORDER BY n DESC, category_rank) AS k FROM n)
SELECT p.rule_bank, p.rule_key, count(*) AS promotions, any_value(rule_matched) AS rule_matched,
       any_value(rule_category) AS rule_category, any_value(use_keywords) AS use_keywords, count(p.found) AS scored,
       any_value(f.found) AS keyword_category,
       CASE WHEN any_value(rule_category) IS NOT NULL AND count(p.found) > 0
            THEN count(*) FILTER (p.found = rule_category) / count(p.found) END AS agreement
FROM p LEFT JOIN f ON f.rule_bank = p.rule_bank AND f.rule_key = p.rule_key AND f.k = 1
GROUP BY p.rule_bank, p.rule_key
"""


def nearest_deals(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The nearest store with a running promotion for every postal point and category, however far it is.

    ``day`` is the day on which promotions run, by default that of the last landing.
    """
    today = F.lit(day).cast("date") if day else records(spark, root).agg(F.max(F.to_date("landed_at")).alias("d")).select("d").scalar()
    runs = F.coalesce(F.col("start") <= today, F.lit(True)) & F.coalesce(F.col("end") >= today, F.lit(True))
    checkpoint_root(spark)
    offers = current_promotions(spark, root).where(runs).groupBy("merchant", "std_category") \
        .agg(F.count("*").alias("promotions")).checkpoint()
    stores = CA.usable_stores(read_table(spark, root, "merchant_cache")).where("latitude is not null and longitude is not null")
    offered = stores.join(offers, F.col("merchant_name") == F.col("merchant"))
    # Of the stores at one place the smallest id counts, so crowded places weigh no more than others.
    sites = offered.groupBy(F.col("std_category").alias("group"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng")) \
        .agg(F.min(F.struct("merchant_id", "store_id", "promotions")).alias("site"))
    points = read_table(spark, root, "gazetteer").select("postal_code", "latitude", "longitude").distinct()
    nearest = nearest_sites(points.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lng")), sites)
    return points.join(nearest, (F.col("latitude") == F.col("lat")) & (F.col("longitude") == F.col("lng"))).select(
        "postal_code", "latitude", "longitude", F.col("group").alias("std_category"), "site.merchant_id",
        "site.store_id", "distance_m", "site.promotions")


NEAREST_DEALS_SQL = f"""
WITH {_CURRENT_SQL},
today AS (SELECT max(CAST(landed_at AS DATE)) AS day FROM feed_records),
offers AS (SELECT merchant, std_category, count(*) AS promotions FROM current, today
           WHERE coalesce(start <= day, true) AND coalesce("end" >= day, true) GROUP BY ALL),
stores AS (SELECT merchant_id, merchant_name, unnest(stores, recursive := true) FROM merchant_cache),
sites AS (SELECT std_category, merchant_id, store_id, latitude AS lat, longitude AS lng, promotions
          FROM stores JOIN offers ON merchant = merchant_name WHERE flag <= 1 AND latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT g.*, s.std_category, merchant_id, store_id, promotions,
         2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians(lat) - radians(latitude)) / 2), 2)
           + cos(radians(latitude)) * cos(radians(lat)) * pow(sin((radians(lng) - radians(longitude)) / 2), 2)))) AS distance_m
  FROM (SELECT DISTINCT postal_code, latitude, longitude FROM gazetteer) g, sites s)
SELECT postal_code, latitude, longitude, std_category, b.m AS merchant_id, b.s AS store_id, b.d AS distance_m, b.p AS promotions
FROM (SELECT postal_code, latitude, longitude, std_category,
             min({{'d': distance_m, 'm': merchant_id, 's': store_id, 'p': promotions}}) AS b FROM pairs GROUP BY ALL)
"""
