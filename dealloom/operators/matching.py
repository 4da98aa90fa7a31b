"""Matching merchants to physical stores and deals to those stores.

Search candidates are de-duplicated, numbered per merchant, scored against
the merchant name and flagged. Deal outlets are then repeated for each usable
store of their merchant, scored by address, and the best-matching stores are
marked. Similarity is the only Python step and runs on distinct pairs only.

Flags: 0 good, 1 weak match, 2 rejected or no store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealloom.functions.similarity import score_pairs, similarities, spread_for_scoring

CANDIDATE_FIELDS = ["name", "vicinity", "types", "place_ref", "lat", "lng"]
NAME_THRESHOLD = 0.5
ADDRESS_THRESHOLD = 0.5
# Candidate fields that order candidates tied on (page_no, pos).
STORE_ID_TIE_ORDER = ["place_ref", "name", "vicinity", "lat", "lng", "types"]


def dedup_candidates(cands: DataFrame) -> DataFrame:
    """Wholly equal results of a merchant counted once, at their last (page_no, pos)."""
    last = cands.groupBy("merchant_name", *CANDIDATE_FIELDS).agg(
        F.max(F.struct("page_no", "pos")).alias("_last"))
    return last.select("merchant_name", F.col("_last.page_no").alias("page_no"),
                       F.col("_last.pos").alias("pos"), *CANDIDATE_FIELDS)


def number_stores(cands: DataFrame) -> DataFrame:
    """store_id: rank of (page_no, pos) within the merchant, from 1, before any filtering.

    A page that landed twice with different bodies gives two candidates the
    same (page_no, pos); the candidate's own fields then decide, so ids are the
    same on every run and every task retry. Candidates are distinct in these
    fields, which makes the order total. A merchant has no more candidates than
    its few landed search pages hold, so its window is small.
    """
    order = [F.col("page_no").asc_nulls_first(), F.col("pos").asc_nulls_first(),
             *[F.col(c).asc_nulls_first() for c in STORE_ID_TIE_ORDER]]
    return cands.withColumn("store_id", F.row_number().over(Window.partitionBy("merchant_name").orderBy(*order)))


def name_scores(stores: DataFrame) -> DataFrame:
    """corr_name = ratio(merchant_name, name); NULL when the name is NULL."""
    return score_pairs(stores, "merchant_name", "name", "corr_name")


def candidate_flag(corr_name: Column, types: Column, accepted: Column, lat: Column, lng: Column) -> Column:
    """Highest of: 1 for a weak name score, 2 for an unaccepted first type or no coordinates."""
    weak = F.when(F.coalesce(corr_name < NAME_THRESHOLD, F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    first = F.get(types, 0)
    accepted_first = F.coalesce(F.array_contains(accepted, first), F.lit(False))
    bad_type = F.when(F.coalesce(F.size(types), F.lit(0)) > 0, F.when(~accepted_first, F.lit(2)))
    no_point = F.when(lat.isNull() | lng.isNull(), F.lit(2))
    return F.greatest(weak, F.coalesce(bad_type, F.lit(0)), F.coalesce(no_point, F.lit(0))).cast("int")


def fan_out_stores(outlets: DataFrame, stores: DataFrame, merchant_col: str = "merchant") -> DataFrame:
    """Repeat each outlet for every usable store of its merchant (exact name).

    ``stores`` holds merchant_name, store_id, flag, google_name, google_address and
    coordinates. An outlet with no usable store keeps one row with flag 2. A
    merchant holding a large share of outlets is split across tasks by adaptive
    skew-join handling on the left side.
    """
    usable = stores.where(F.col("flag") <= 1).withColumnRenamed("merchant_name", "_store_merchant") \
        .withColumnRenamed("flag", "store_flag")
    joined = outlets.join(usable, F.col(merchant_col) == F.col("_store_merchant"), "left")
    return joined.withColumn("store_flag", F.coalesce(F.col("store_flag"), F.lit(2))).drop("_store_merchant")


def best_address(outlets: DataFrame, stores: DataFrame, merchant_col: str = "merchant",
                 address_col: str = "address") -> DataFrame:
    """Repeat each outlet for its merchant's usable stores and mark the best-matching addresses.

    Rows are those of ``fan_out_stores``. Adds corr_address =
    ratio(google_address, address), true_address for every store tied for the
    best, and weak (best below the threshold). An outlet without an address
    scores 0 and marks nothing; no row is dropped.

    A merchant's stores come from a few search pages, so they stay together in
    one array: each distinct address of a merchant is scored against all of them
    at once, and outlets are repeated last, after the one join that moves them.
    """
    fields = [F.col(c).alias("store_flag" if c == "flag" else c) for c in stores.columns if c != "merchant_name"]
    usable = stores.where(F.col("flag") <= 1).groupBy(F.col("merchant_name").alias("_merchant")) \
        .agg(F.collect_list(F.struct(*fields)).alias("_stores"))
    address = F.coalesce(F.col(address_col), F.lit(""))
    places = outlets.select(F.col(merchant_col).alias("_merchant"), address.alias("_address")).distinct()
    scored = spread_for_scoring(places.join(usable, "_merchant")).withColumn(
        "_scores", similarities(F.col("_stores.google_address"), F.nullif(F.col("_address"), F.lit(""))))

    def marked(store: Column, score: Column) -> Column:
        best = F.array_max("_scores")
        chosen = F.coalesce(score == best, F.lit(False))
        return (store.withField("corr_address", score).withField("true_address", chosen)
                .withField("weak", chosen & (best < ADDRESS_THRESHOLD)))

    matched = scored.select("_merchant", "_address", F.zip_with("_stores", "_scores", marked).alias("_stores"))
    joined = outlets.join(matched, (F.col(merchant_col) == F.col("_merchant")) & (address == F.col("_address")), "left")
    return joined.select(*[F.col(c) for c in outlets.columns], F.inline_outer("_stores")).withColumns({
        "store_flag": F.coalesce("store_flag", F.lit(2)),
        "corr_address": F.when(address == F.lit(""), F.lit(0.0)).otherwise(F.col("corr_address")),
        "true_address": F.coalesce("true_address", F.lit(False)),
        "weak": F.coalesce("weak", F.lit(False)),
    })


def merge_flags(store_flag: Column, weak: Column) -> Column:
    """Greatest of the store flag (2 with no store) and 1 for a weak address match."""
    return F.greatest(F.coalesce(store_flag, F.lit(2)),
                      F.when(F.coalesce(weak, F.lit(False)), F.lit(1)).otherwise(F.lit(0))).cast("int")


def route(is_online: Column, latitude: Column) -> Column:
    """'online' first, then 'located' when coordinates are known, else 'lookup'."""
    return F.when(F.coalesce(is_online, F.lit(False)), F.lit("online")) \
        .when(latitude.isNotNull(), F.lit("located")).otherwise(F.lit("lookup"))
