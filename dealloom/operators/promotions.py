"""Keeping the current version of every feed promotion.

Banks resend promotions under the same ``promo_id`` with later landing times and
edited terms, and the same record can land twice. ``current_promotions``
reduces landed records to one current row per (bank, promo_id);
``merge_promotions`` folds a new batch into an existing keyed table so that
re-merging rows already seen, or rows older than the current version,
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["bank", "promo_id"]
RECORD_COLUMNS = ["promo_id", "bank", "source_url", "merchant", "main", "subcategory", "long_promo",
                  "short_promo", "website", "address", "telephone", "start_date", "end_date", "terms",
                  "small_image", "hero_image", "landed_at"]


def row_fingerprint(df: DataFrame, columns: list[str] | None = None) -> F.Column:
    """A 64-bit hash over all record columns; NULL and empty text hash differently."""
    cols = columns or [c for c in df.columns]
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.xxhash64(*parts)


def _version_order() -> F.Column:
    """Latest landing first, then the greater terms text (NULL lowest), then the row hash."""
    return F.struct("landed_at", "terms", "_fp")


def current_promotions(records: DataFrame) -> DataFrame:
    """One row per (bank, promo_id): the current version and version statistics.

    All work happens after a single hash shuffle on the key: the identical-row
    removal and the per-key reduction both reuse that partitioning. Records are
    told apart by their fingerprint, so only the reported columns are moved.
    """
    r = records.select(*[c for c in RECORD_COLUMNS if c in records.columns])
    r = r.select(*KEY, "merchant", "terms", "landed_at", row_fingerprint(r).alias("_fp"))
    distinct_rows = r.repartition(*KEY).dropDuplicates()
    best = F.max_by(F.struct("merchant", "terms", "landed_at"), _version_order())
    return (distinct_rows.groupBy(*KEY)
            .agg(best.alias("cur"), F.min("landed_at").alias("first_landed_at"),
                 F.count("*").cast("int").alias("versions"),
                 F.array_sort(F.collect_set("_fp")).alias("seen"))
            .select("bank", "promo_id", F.col("cur.merchant").alias("merchant"),
                    F.col("cur.terms").alias("terms"), F.col("cur.landed_at").alias("landed_at"),
                    "first_landed_at", "versions", "seen"))


def merge_promotions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold newly landed records into the keyed promotions table.

    ``current`` has the columns of ``current_promotions``. A batch row replaces
    the current version only if it is newer by (landed_at, terms); rows whose
    fingerprint was already seen for the key count no new version.
    """
    incoming = current_promotions(batch)
    joined = current.alias("c").join(incoming.alias("n"), KEY, "full_outer")
    seen = F.array_union(F.coalesce(F.col("c.seen"), F.array().cast("array<bigint>")),
                         F.coalesce(F.col("n.seen"), F.array().cast("array<bigint>")))
    newer = F.col("c.landed_at").isNull() | (
        F.col("n.landed_at").isNotNull() &
        (F.struct(F.col("n.landed_at"), F.col("n.terms")) > F.struct(F.col("c.landed_at"), F.col("c.terms"))))

    def pick(name: str) -> F.Column:
        return F.when(newer, F.col(f"n.{name}")).otherwise(F.col(f"c.{name}"))

    return joined.select(
        *KEY, pick("merchant").alias("merchant"), pick("terms").alias("terms"),
        pick("landed_at").alias("landed_at"),
        F.least(F.col("c.first_landed_at"), F.col("n.first_landed_at")).alias("first_landed_at"),
        F.size(F.array_sort(seen)).cast("int").alias("versions"), F.array_sort(seen).alias("seen"))


def _rest(records: DataFrame) -> list[str]:
    """The columns that break ties between rows landed at once: terms first, then table order."""
    return ["terms", *[c for c in RECORD_COLUMNS if c in records.columns and c not in ("terms", "landed_at", *KEY)]]


def latest_records(records: DataFrame) -> DataFrame:
    """The record that is current for each (bank, promo_id), with all its columns.

    It is the one that landed last; among those that landed together, the one
    with the greatest terms counts, then the greatest other columns. Nulls are
    the lowest.
    """
    best = F.max(F.struct("landed_at", *_rest(records))).alias("r")
    return records.groupBy(*KEY).agg(best).select(*KEY, "r.*")


def promotion_versions(records: DataFrame) -> DataFrame:
    """Every version of each promotion: ``version, valid_from, valid_to, is_current, changed`` and the record's columns.

    A version lasts while records land that equal it in all columns but
    ``landed_at``. Late records take their place in time, so the history is the
    same in whichever order they arrive. One shuffle on the promotion's key
    serves the choice among records that landed together and the comparison of
    neighbours.
    """
    rest = _rest(records)
    columns = [c for c in RECORD_COLUMNS if c in rest]
    landed = (records.select(*KEY, "landed_at", *rest).repartition(*KEY)
              .groupBy(*KEY, "landed_at").agg(F.max(F.struct(*rest)).alias("now")))
    in_time = Window.partitionBy(*KEY).orderBy("landed_at")
    before = landed.withColumn("before", F.lag("now").over(in_time))
    first = F.row_number().over(in_time) == 1
    started = before.withColumn("first", first).where(F.col("first") | ~F.col("now").eqNullSafe(F.col("before")))
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in columns]
    until = F.lead("landed_at").over(in_time)
    return started.select(
        *KEY, F.row_number().over(in_time).cast("int").alias("version"), F.col("landed_at").alias("valid_from"),
        until.alias("valid_to"), until.isNull().alias("is_current"),
        F.when(F.col("first"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs))).alias("changed"),
        *[F.col(f"now.{c}").alias(c) for c in columns])
