"""Writers for dated extracts, raw snapshots and stored tables.

Extracts land under one folder per run date and source. Writers never delete
or replace existing output: a rerun of a day adds a version of its extract,
and readers take the latest complete one. Arrays are written as JSON text because CSV has no array
type, and white space is kept as is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from dealloom.sources.versions import latest_path, next_path


def _csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _extract_folder(root: str, run_date: str, source: str) -> str:
    return f"{root.rstrip('/')}/run_date={run_date}/source={source}"


def write_dated_csv(deals: DataFrame, root: str, run_date: str, source: str) -> str:
    """Write deals as CSV with a header to the next ``root/run_date=<d>/source=<s>/v<n>`` and return that path."""
    path = next_path(deals.sparkSession, _extract_folder(root, run_date, source))
    _csv_writer(deals).csv(path)
    return path


def _csv_writer(deals: DataFrame):
    return (_csv_ready(deals).write.mode("errorifexists")
            .option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def write_daily_csv(deals: DataFrame, path: str) -> str:
    """Write the deals of several days as one extract per ``run_date`` and ``bank`` under ``path``, and return it."""
    _csv_writer(deals).partitionBy("run_date", "bank").csv(path)
    return path


# Stands for an unquoted empty field when extracts are read back. A text value
# equal to it would read back as NULL; it is built from NUL characters, which
# deal text does not hold.
_NULL_MARK = "\u0000null\u0000"


def read_dated_csv(spark, root: str, run_date: str, source: str, schema: StructType) -> DataFrame:
    """Read one day's extract of a source back with its typed ``schema``.

    Array, map and struct columns were written as JSON text and are parsed
    back; the other columns are read with their own types. A day without an
    extract raises FileNotFoundError.
    """
    path = latest_path(spark, _extract_folder(root, run_date, source))
    if path is None:
        raise FileNotFoundError(f"no extract of {source} for {run_date} under {root}")
    return read_csv_extract(spark, path, schema)


def read_csv_extract(spark, path: str, schema: StructType) -> DataFrame:
    """Read the files of an extract with their typed ``schema``."""
    nested = (ArrayType, MapType, StructType)
    text_schema = StructType([StructField(f.name, StringType() if isinstance(f.dataType, nested) else f.dataType)
                              for f in schema.fields])
    # The writer leaves NULL as an unquoted empty field and writes an empty
    # string as "". The parser hands an unquoted empty field over as the null
    # marker and a quoted one as "", so both come back as they were written.
    df = (spark.read.schema(text_schema).option("header", True).option("multiLine", True)
          .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).option("nullValue", _NULL_MARK)
          .option("emptyValue", "").option("mode", "FAILFAST").csv(path))
    return df.select(*[F.from_json(F.col(f.name), f.dataType).alias(f.name) if isinstance(f.dataType, nested)
                       else F.col(f.name) for f in schema.fields])


def snapshot_stamp(run_date: str) -> str:
    return dt.date.fromisoformat(run_date).strftime("%Y%m%d")


def write_raw_snapshot(rows: DataFrame, root: str, run_date: str) -> str:
    """Write raw listing rows to ``root/<yyyyMMdd>`` (Parquet) and return that path."""
    path = f"{root.rstrip('/')}/{snapshot_stamp(run_date)}"
    rows.write.mode("errorifexists").parquet(path)
    return path


def write_table(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as a Parquet table at ``path`` (which must not exist yet) and return it."""
    rows.write.mode("errorifexists").parquet(path)
    return path
