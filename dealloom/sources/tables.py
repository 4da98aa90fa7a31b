"""Reading the landed tables and the small fixed dimensions.

Every table is one Parquet data set under a root folder. Dimensions are
broadcast only after their row count is checked against a bound; a dimension
that outgrows its bound is joined without a hint, so Spark picks a shuffle join.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Upper row bounds under which a dimension may be shipped to every task. Rows
# of these tables are narrow (a few short strings and numbers), so each bound
# keeps a broadcast to tens of megabytes at most.
BROADCAST_ROW_BOUNDS = {
    "regions": 1_000,
    "cards": 10_000,
    "venues": 1_000,
    "categories": 1_000,
    "category_rules": 100_000,
    "gazetteer": 500_000,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables that grow with the data; the rest are small fixed dimensions.
GROWING_TABLES = {"feed_payloads", "feed_records", "web_pages", "search_responses", "places",
                  "merchant_cache"}


# Session setting: spread small tables over all task slots (see ``spread``).
SPREAD_SETTING = "spark.dealloom.spreadSmallTables"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots when the scan yields fewer partitions.

    Only done where the session asks for it: it costs a shuffle of the whole
    table, which pays off for small files on one machine alone.
    """
    if df.sparkSession.conf.get(SPREAD_SETTING, "false") != "true":
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def with_instants(df: DataFrame) -> DataFrame:
    """Read zone-less time columns as instants.

    Landed times are written as UTC wall-clock values without a zone, which
    Spark reads as TIMESTAMP_NTZ; the session runs in UTC, so casting them to
    TIMESTAMP keeps every value and gives all jobs one time type.
    """
    local = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    return df.withColumns({c: F.col(c).cast("timestamp") for c in local}) if local else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = with_instants(spark.read.parquet(table_path(root, name)))
    return spread(df) if name in GROWING_TABLES else df


# Keys that must be unique, as a repeated one would repeat every deal joined to it.
UNIQUE_KEYS = {"regions": "postal_sector", "venues": "zone"}

# Fixed dimensions read in a session, by path and state of the files: jobs of a
# session share one DataFrame per dimension (and whatever is derived from it
# once, such as the keyword lexicon) until its files change.
_dimensions: "weakref.WeakKeyDictionary[SparkSession, dict[tuple, tuple[DataFrame, bool]]]" = weakref.WeakKeyDictionary()


def _file_state(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of each file of a table."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def _dimension_path(spark: SparkSession, root: str, name: str) -> str:
    path = table_path(root, name)
    if name in DIMENSION_CSV_SCHEMAS:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
            return f"{root.rstrip('/')}/{name}.csv"
    return path


def dimension_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A fixed dimension's rows, unchecked: its Parquet table or else the CSV file it is delivered as."""
    path = _dimension_path(spark, root, name)
    return read_dimension_csv(spark, path, name) if path.endswith(".csv") else read_table(spark, root, name)


def _require_unique(df: DataFrame, name: str) -> None:
    """Raise ValueError if a dimension's key that must be unique is repeated."""
    key = UNIQUE_KEYS.get(name)
    repeated = key and df.groupBy(key).count().where("count > 1").first()
    if repeated:
        raise ValueError(f"{name}: {key} {repeated[0]} is repeated")


def _dimension(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, bool]:
    path = _dimension_path(spark, root, name)
    known, key = _dimensions.setdefault(spark, {}), (path, _file_state(spark, path))
    if key not in known:
        df, bound = dimension_rows(spark, root, name), BROADCAST_ROW_BOUNDS.get(name, 10_000)
        _require_unique(df, name)
        small = df.limit(bound + 1).count() <= bound
        known[key] = (F.broadcast(df) if small else df, small)
    return known[key]


def read_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a fixed dimension and broadcast it when its size is within bound.

    Raises ValueError if a key that must be unique is repeated.
    """
    return _dimension(spark, root, name)[0]


def within_bound(spark: SparkSession, root: str, name: str) -> bool:
    """Whether a dimension is within its broadcast bound."""
    return _dimension(spark, root, name)[1]


# Column layouts of the dimensions that are delivered as CSV files with a
# header line; columns are taken by position, so header spelling does not matter.
DIMENSION_CSV_SCHEMAS = {
    "regions": ("postal_sector int, postal_district int, postal_district_name string, "
                "general_location string, suggested_area string"),
    "cards": ("card_type string, issuer string, bank string, ccbuddy_card_name string, "
              "singsaver_card_name string, card_name string, deal_handler string"),
}


def read_dimension_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a dimension delivered as CSV: UTF-8 with or without a byte order mark, a
    header line, and quoted fields that may hold commas, quotes and line breaks.

    Empty cells are NULL; other text stays as it is. A malformed line fails the read
    rather than turning into a row of NULLs.
    """
    rows = (spark.read.schema(DIMENSION_CSV_SCHEMAS[name])
            .option("header", True).option("encoding", "UTF-8").option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("emptyValue", "").option("mode", "FAILFAST")
            .csv(path))
    return rows.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if f.dataType.typeName() == "string" else f.name
                         for f in rows.schema.fields])


def load_dimensions(spark: SparkSession, files: dict[str, str], folder: str) -> DataFrame:
    """Store dimensions delivered as CSV ``files`` (path by name) as typed tables, and tell what was read.

    Each goes to ``folder`` as ``<name>.parquet``, where ``read_dimension`` finds it; what
    is there already is not replaced. A repeated key that must be unique stops the
    run before anything is stored.

    Returns one row per dimension and distinct row: its ``cells`` as text and how
    many ``copies`` the file holds.
    """
    read = {name: read_dimension_csv(spark, path, name) for name, path in files.items()}
    for name, rows in read.items():
        _require_unique(rows, name)
    told = None
    for name, rows in read.items():
        rows.write.mode("errorifexists").parquet(table_path(folder, name))
        stored = read_table(spark, folder, name)
        cells = F.array(*[F.col(c).cast("string") for c in stored.columns])
        counted = stored.groupBy(F.lit(name).alias("dimension"), cells.alias("cells")).agg(F.count("*").alias("copies"))
        told = counted if told is None else told.union(counted)
    return told
