"""The daily update: what has landed goes into tables that are kept from run to run.

A run takes any number of days. It reads the latest complete version of the state,
writes every table anew beside it and marks the new version last, so its days count
whole or not at all, and the state being read is never touched. Everything known
carries the day since which it is known. So a day brings the same whether it is run
by itself, with others or again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealloom.functions import images as I
from dealloom.operators import cache as CA
from dealloom.operators.outlets import explode_outlets
from dealloom.operators.promotions import current_promotions, merge_promotions, row_fingerprint
from dealloom.plans.feed_fields import IMAGE_BASE, records
from dealloom.plans.feed_reports import RUN_TS
from dealloom.plans.standard import STANDARD_SCHEMA, feed_deals, to_standard
from dealloom.session import run_folder
from dealloom.sources.sinks import read_csv_extract, write_daily_csv, write_table
from dealloom.sources.tables import read_dimension, read_table
from dealloom.sources.versions import latest_path, mark_complete, next_path, read_together

# The tables of a state. ``contents`` and ``merchants`` hold the day since which each is known.
TABLES = ["promotions", "contents", "merchants", "images", "days"]
PROMOTION = ["bank", "promo_id"]
# Stands for the time before the first day.
EVER = "0001-01-01"


def _known_since(landed: DataFrame, known: DataFrame | None, keys: list[str]) -> DataFrame:
    """``keys`` and ``since``, the first day of each in ``landed`` or ``known``."""
    rows = landed.select(*keys, F.col("run_date").alias("since"))
    return (rows if known is None else rows.union(known.select(*keys, "since"))).groupBy(*keys).agg(F.min("since").alias("since"))


def _merchants(rows: DataFrame, cache: DataFrame, cached_at: str) -> DataFrame:
    """The next merchant cache; new merchants have ids that continue the old ones and the day they landed first."""
    since = _known_since(rows.where("merchant is not null"), cache.withColumnRenamed("merchant_name", "merchant"), ["merchant"])
    return CA.update_cache(cache, rows, cached_at).join(
        since.withColumnRenamed("merchant", "merchant_name"), "merchant_name")


def _image_files(rows: DataFrame) -> DataFrame:
    """Each day's image files with a URL to fetch them from; every day has its own folder."""
    url = I.image_url(IMAGE_BASE, F.col("small_image"), F.col("hero_image"))
    named = rows.select("run_date", url.alias("url")).where("url is not null")
    return named.groupBy("run_date", I.image_file_name(F.col("url")).alias("file_name")).agg(F.min("url").alias("url"))


def _report(rows: DataFrame, contents: DataFrame, merchants: DataFrame, files: DataFrame) -> DataFrame:
    """One row per day in ``rows`` with what it brought."""
    landed = rows.groupBy("run_date").agg(F.count("*").alias("rows_landed"))
    deals = explode_outlets(rows.select("run_date", "address")).groupBy("run_date").agg(F.count("*").alias("deals"))
    known = contents.withColumn("first", F.min("since").over(Window.partitionBy(*PROMOTION)))
    told = rows.select("run_date", *PROMOTION, "content").distinct().join(known, [*PROMOTION, "content"])
    promotions = (told.groupBy("run_date", *PROMOTION)
                  .agg(F.min("first").alias("first"), F.max(F.col("since") == F.col("run_date")).alias("fresh"))
                  .groupBy("run_date").agg(
                      F.count_if(F.col("first") == F.col("run_date")).alias("new_promotions"),
                      F.count_if((F.col("first") < F.col("run_date")) & F.col("fresh")).alias("changed_promotions")))
    new = rows.select("run_date", "merchant").distinct().join(
        merchants.select(F.col("merchant_name").alias("merchant"), F.col("since").alias("run_date")), ["merchant", "run_date"])
    new = new.groupBy("run_date").agg(F.count("*").alias("new_merchants"))
    images = files.groupBy("run_date").agg(F.count("*").alias("images"))
    joined = landed
    for part in (deals, promotions, new, images):
        joined = joined.join(part, "run_date", "left")
    return joined.fillna(0)


def daily_run(spark: SparkSession, root: str, state: str | None = None, days: tuple[str, str] | None = None,
              cached_at: str = RUN_TS) -> DataFrame:
    """Take the feed's days into the kept state and report what each day has brought so far.

    ``state`` is a folder that outlives the run; without one the run starts from
    nothing. ``days`` are the first and last UTC day to take, by default all in the
    feed. The merchant cache under ``root`` is the one before the first day.

    Besides the tables of the state, a run writes one extract per bank and day (see
    ``read_day``) and ``new_images``, the files that the days' folders lack. A day that
    is run again replaces its extracts and lists no file again. Records that a
    repeated day no longer holds stay known.
    """
    folder = state or run_folder(spark, "daily")
    old = read_together(spark, folder, TABLES) or {}
    path = next_path(spark, folder)
    landed = records(spark, root).withColumn("run_date", F.to_date("landed_at"))
    if days:
        landed = landed.where(F.col("run_date").between(*[F.lit(d).cast("date") for d in days]))
    landed = landed.withColumn("content", row_fingerprint(
        landed, [c for c in landed.columns if c not in ("landed_at", "run_date", *PROMOTION)]))
    rows = spark.read.parquet(write_table(landed.dropDuplicates(), f"{path}/records"))

    def keep(name: str, table: DataFrame) -> DataFrame:
        return spark.read.parquet(write_table(table, f"{path}/{name}"))

    keep("promotions", merge_promotions(old["promotions"], rows) if old else current_promotions(rows))
    contents = keep("contents", _known_since(rows, old.get("contents"), [*PROMOTION, "content"]))
    cache = old.get("merchants") or read_table(spark, root, "merchant_cache").withColumn("since", F.lit(EVER).cast("date"))
    merchants = keep("merchants", _merchants(rows, cache, cached_at))
    files = _image_files(rows)
    new_files = keep("new_images", files.join(old["images"], ["run_date", "file_name"], "left_anti") if old else files)
    keep("images", old["images"].unionByName(new_files) if old else new_files)

    rules, categories, regions = (read_dimension(spark, root, n) for n in ("category_rules", "categories", "regions"))
    # Range partitions keep a small extract in one file and split a large one; the way to standard deals has no shuffle.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.drop("content").repartitionByRange(parts, "run_date", "bank", "promo_id")
    deals = feed_deals(spread, rules, categories, regions, keep=("run_date",))
    dated = F.concat(F.lit("images/feed/"), F.col("run_date").cast("string"), F.lit("/"), I.image_file_name(F.col("image_url")))
    extracts = write_daily_csv(to_standard(deals.withColumn("image_path", dated), keep=["run_date", "bank"]), f"{path}/extracts")

    report = _report(rows, contents, merchants, files).withColumn("extracts", F.lit(extracts))
    if old:
        report = report.unionByName(old["days"].join(report.select("run_date"), "run_date", "left_anti"))
    told = keep("days", report)
    mark_complete(spark, path)
    return told.drop("extracts")


def read_day(spark: SparkSession, state: str, run_date: str, bank: str) -> DataFrame:
    """The standard deals of a bank and day, from the last run that took the day."""
    path = latest_path(spark, state)
    day = path and spark.read.parquet(f"{path}/days").where(F.col("run_date") == F.lit(run_date).cast("date")).first()
    if not day:
        raise FileNotFoundError(f"{run_date} has not been run in {state}")
    return read_csv_extract(spark, f"{day['extracts']}/run_date={run_date}/bank={bank}", STANDARD_SCHEMA)


DAILY_RUN_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM feed_records),
d AS (SELECT *, CAST(landed_at AS DATE) AS run_date,
             hash(source_url, merchant, main, subcategory, long_promo, short_promo, website, address, telephone,
                  start_date, end_date, terms, small_image, hero_image) AS content
      FROM r),
f AS (SELECT *, min(run_date) OVER (PARTITION BY bank, promo_id) AS first,
             min(run_date) OVER (PARTITION BY bank, promo_id, content) AS since,
             min(run_date) OVER (PARTITION BY merchant) AS merchant_since,
             merchant IN (SELECT merchant_name FROM merchant_cache) AS cached,
             string_split(coalesce(nullif(small_image, ''), nullif(hero_image, '')), '/')[-1] AS name
      FROM d)
SELECT run_date, count(*) AS rows_landed,
       CAST(sum(CASE WHEN len(regexp_extract_all(address, '\\d{{6}}')) >= 2
                THEN len(regexp_extract_all(address, '\\d{{6}}')) ELSE 1 END) AS BIGINT) AS deals,
       count(DISTINCT (bank, promo_id)) FILTER (first = run_date) AS new_promotions,
       count(DISTINCT (bank, promo_id)) FILTER (first < run_date AND since = run_date) AS changed_promotions,
       count(DISTINCT merchant) FILTER (merchant_since = run_date AND NOT cached) AS new_merchants,
       count(DISTINCT name) AS images
FROM f GROUP BY run_date
"""
