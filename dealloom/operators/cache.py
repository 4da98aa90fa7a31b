"""The merchant cache: resolved merchants and their candidate stores.

The cache is insert-only. New merchant names get ids after the highest stored
id, in order of first appearance in the feed, and old entries never change.
Each update is written as a new snapshot; the snapshot being read is never
overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealloom.operators.ids import with_dense_index

STORE_FIELDS = ["store_id", "google_name", "google_address", "latitude", "longitude", "corr_name",
                "flag", "postal_code"]


def store_rows(cache: DataFrame) -> DataFrame:
    """One row per cached candidate store, with its merchant; merchants without stores give none."""
    return cache.select("merchant_id", "merchant_name", "cached_at", F.inline("stores"))


def usable_stores(cache: DataFrame) -> DataFrame:
    """Stores good enough to match deals to (flag 0 or 1)."""
    return store_rows(cache).where(F.col("flag") <= 1)


def first_appearance(feed: DataFrame) -> DataFrame:
    """(merchant, first_landed_at, first_promo_id) for each distinct merchant text."""
    first = feed.where(F.col("merchant").isNotNull()).groupBy("merchant") \
        .agg(F.min(F.struct("landed_at", "promo_id")).alias("f"))
    return first.select("merchant", F.col("f.landed_at").alias("first_landed_at"),
                        F.col("f.promo_id").alias("first_promo_id"))


def uncached_merchants(feed: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct feed merchant texts with no cache entry of exactly equal name."""
    known = cache.select(F.col("merchant_name").alias("merchant"))
    return first_appearance(feed).join(known, "merchant", "left_anti")


def max_merchant_id(cache: DataFrame) -> DataFrame:
    return cache.agg(F.coalesce(F.max("merchant_id"), F.lit(0)).cast("long").alias("_max_id"))


def new_merchant_ids(feed: DataFrame, cache: DataFrame) -> DataFrame:
    """(merchant, merchant_id, first_landed_at) for uncached names, ids continuing the cache's."""
    fresh = uncached_merchants(feed, cache)
    numbered = with_dense_index(
        fresh, [F.col("first_landed_at"), F.col("first_promo_id"), F.col("merchant")], "_n", start=1)
    return numbered.withColumn("merchant_id", F.col("_n") + max_merchant_id(cache).select("_max_id").scalar()) \
        .drop("_n")


def update_cache(cache: DataFrame, feed: DataFrame, cached_at: str) -> DataFrame:
    """The next cache snapshot: old entries unchanged plus new names with no stores yet."""
    new = new_merchant_ids(feed, cache).select(
        "merchant_id", F.col("merchant").alias("merchant_name"),
        F.to_timestamp(F.lit(cached_at)).alias("cached_at"),
        F.array().cast(cache.schema["stores"].dataType).alias("stores"))
    return cache.select("merchant_id", "merchant_name", "cached_at", "stores").unionByName(new)


def store_lists(stores: DataFrame, stores_type) -> DataFrame:
    """(merchant_name, stores): each merchant's candidate stores as one array in store_id order.

    ``stores`` has one row per candidate with the fields of ``stores_type``'s
    element struct. A merchant's candidates come from its own search (a few
    result pages), so each array is small.
    """
    element = stores_type.elementType
    fields = [F.col(f.name).cast(f.dataType).alias(f.name) for f in element.fields]
    return stores.groupBy("merchant_name").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("stores"))


def update_cache_with_stores(cache: DataFrame, feed: DataFrame, stores: DataFrame,
                             cached_at: str) -> DataFrame:
    """The next cache snapshot: old entries unchanged plus new names with their stores.

    New names take ids as in ``update_cache``; a name whose search found
    nothing is kept with an empty store list, so it is not searched again.
    """
    stores_type = cache.schema["stores"].dataType
    new = new_merchant_ids(feed, cache).select(
        "merchant_id", F.col("merchant").alias("merchant_name"),
        F.to_timestamp(F.lit(cached_at)).alias("cached_at"))
    lists = store_lists(stores.join(new.select("merchant_name"), "merchant_name", "left_semi"), stores_type)
    entries = new.join(lists, "merchant_name", "left").select(
        "merchant_id", "merchant_name", "cached_at",
        F.coalesce(F.col("stores"), F.array().cast(stores_type)).alias("stores"))
    return cache.select("merchant_id", "merchant_name", "cached_at", "stores").unionByName(entries)
