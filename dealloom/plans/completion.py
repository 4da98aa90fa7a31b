"""Completing standard deals with stores, locations, cards and ids.

Each deal is routed once: online deals need no place; located deals (with
coordinates) get a postal code from the gazetteer when they lack one; the
rest are repeated for every usable cached store of their merchant and the
best-matching addresses are marked. The three branches are combined by
column name, fanned out to every eligible card, and numbered into deal ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealloom.operators import cache as CA
from dealloom.operators import geo as G
from dealloom.operators import matching as M
from dealloom.operators.ids import with_dense_index
from dealloom.plans.feed_reports import RUN_TS
from dealloom.plans.standard import _both_sources
from dealloom.session import checkpoint_root
from dealloom.sources.tables import read_dimension, read_table, within_bound

REGION_COLUMNS = ["postal_sector", "postal_district", "postal_district_name", "general_location",
                  "suggested_area"]


def complete(deals: DataFrame, stores: DataFrame, gazetteer: DataFrame, regions: DataFrame,
             cards: DataFrame, run_ts: str = RUN_TS, broadcast_gazetteer: bool = False) -> DataFrame:
    """Completed deals: one row per deal, candidate store and eligible card, with ``deal_id``.

    The routed deals are checkpointed once, so the three branches read stored
    rows instead of re-running the source pipelines.
    """
    checkpoint_root(deals.sparkSession)
    deals = deals.withColumn("route", M.route(F.col("is_online"), F.col("latitude"))).checkpoint(eager=True)
    base = deals.drop("sector", "district", "district_name", "general_location", "area")

    online = base.where(F.col("route") == "online").withColumns({
        "google_name": F.col("merchant_name"), "true_address": F.lit(True),
        "latitude": F.lit(None).cast("double"), "longitude": F.lit(None).cast("double"),
        "postal_code": F.lit(None).cast("string"), "flag": F.coalesce(F.col("flag"), F.lit(0)),
    })
    online = online.withColumns({c: F.lit("Online") for c in REGION_COLUMNS[2:]}) \
        .withColumns({c: F.lit(None).cast("int") for c in REGION_COLUMNS[:2]})

    located = base.where(F.col("route") == "located")
    # Only deals without a postal code are looked up.
    lacking = F.when(F.coalesce(F.length("postal_code"), F.lit(0)) != 6, F.col("latitude"))
    located = G.nearest_postal_code(located.withColumn("_lat", lacking), gazetteer, lat_col="_lat",
                                    broadcast_gazetteer=broadcast_gazetteer).drop("_lat")
    located = located.withColumns({
        "google_name": F.col("merchant_name"), "google_address": F.col("address"),
        "true_address": F.lit(True), "flag": F.coalesce(F.col("flag"), F.lit(0)),
        "postal_code": F.when(F.length("postal_code") == 6, F.col("postal_code"))
        .otherwise(F.col("geocoded_code")),
    }).drop("geocoded_code", "geocoded_distance_m")
    located = G.postal_region_strict(located, regions)

    lookup = base.where(F.col("route") == "lookup").drop("latitude", "longitude", "postal_code")
    store_cols = stores.select(
        "merchant_name", "merchant_id", "store_id", "google_name", "google_address", "latitude",
        "longitude", "corr_name", "flag", "postal_code")
    marked = M.best_address(lookup.withColumnRenamed("flag", "deal_flag"), store_cols, "merchant_name")
    lookup = marked.withColumn(
        "flag", F.greatest(M.merge_flags(F.col("store_flag"), F.col("weak")),
                           F.coalesce(F.col("deal_flag"), F.lit(0)))).drop("deal_flag", "store_flag", "weak")
    lookup = G.postal_region_strict(lookup, regions)

    combined = online.unionByName(located, allowMissingColumns=True).unionByName(
        lookup, allowMissingColumns=True)
    card_rows = cards.distinct().select(
        F.col("deal_handler").alias("_handler"), "card_type", "issuer", F.col("card_name").alias("_card"))
    with_cards = combined.withColumnRenamed("card_name", "deal_handler") \
        .join(card_rows, F.col("deal_handler") == F.col("_handler"), "left") \
        .drop("_handler").withColumnRenamed("_card", "card_name")
    order = [F.col(c).asc_nulls_first() for c in ("deal_key", "store_id", "card_type", "issuer", "card_name")]
    numbered = with_dense_index(with_cards, order, "_n")
    epoch = F.unix_timestamp(F.to_timestamp(F.lit(run_ts))).cast("string")
    bank = F.substring_index(F.col("deal_handler"), "_", 1)
    return numbered.withColumn("deal_id", F.concat_ws("_", F.lit("sg"), bank, epoch, F.col("_n").cast("string"))) \
        .drop("_n")


def completed_deals(spark: SparkSession, root: str) -> DataFrame:
    """Feed and listing deals completed with stores, regions, cards and deal ids."""
    deals = _both_sources(spark, root).select(
        "deal_key", "source", "is_online", "merchant_name", "address", "latitude", "longitude", "postal_code",
        "flag", "card_name", "std_category", "promotion", "start", "end")
    stores = CA.store_rows(read_table(spark, root, "merchant_cache"))
    done = complete(deals, stores, read_table(spark, root, "gazetteer"),
                    read_dimension(spark, root, "regions"), read_dimension(spark, root, "cards"),
                    broadcast_gazetteer=within_bound(spark, root, "gazetteer"))
    return done.select(
        "deal_id", "deal_key", "source", "route", "merchant_name", "deal_handler", "card_type", "issuer",
        "card_name", "merchant_id", "store_id", "google_name", "google_address", "latitude", "longitude",
        "postal_code", "corr_name", "corr_address", "true_address", "flag", *REGION_COLUMNS,
        "std_category", "promotion", "start", "end")
