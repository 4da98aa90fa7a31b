"""Tables that are kept between runs, as numbered versions under one folder.

A run reads the latest complete version and writes the next one, so no version
is ever changed or replaced. A version counts once Spark has marked it with
``_SUCCESS``; what a failed run left behind is passed over and its number is
not used again. Two runs that write the same version at once: one of them fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _numbers(spark: SparkSession, folder: str, complete: bool) -> list[int]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/v[0-9]*{'/_SUCCESS' if complete else ''}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    paths = [f.getPath().getParent() if complete else f.getPath() for f in found]
    return [int(p.getName()[1:]) for p in paths]


def latest_path(spark: SparkSession, folder: str) -> str | None:
    """The folder of the latest complete version, or None if there is none."""
    numbers = _numbers(spark, folder, complete=True)
    return f"{folder.rstrip('/')}/v{max(numbers)}" if numbers else None


def next_path(spark: SparkSession, folder: str) -> str:
    """The folder that the next version goes to."""
    return f"{folder.rstrip('/')}/v{max(_numbers(spark, folder, complete=False), default=0) + 1}"


def read_latest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The latest complete version of a table, or None before the first."""
    path = latest_path(spark, folder)
    return spark.read.parquet(path) if path else None


def write_next(table: DataFrame, folder: str) -> DataFrame:
    """Write ``table`` as the next version and read it back."""
    spark = table.sparkSession
    path = next_path(spark, folder)
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_together(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame] | None:
    """The tables of the latest complete version of a state, or None before the first."""
    path = latest_path(spark, folder)
    return {name: spark.read.parquet(f"{path}/{name}") for name in names} if path else None


def mark_complete(spark: SparkSession, path: str) -> None:
    """Make a version count whose tables were written one by one; until then readers pass it over."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, False).close()
