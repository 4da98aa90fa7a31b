"""Dense, ordered row numbers without a single-partition or single-group window.

A global ``row_number()`` with no ``partitionBy`` funnels every row through one
task. Instead rows are range-partitioned and sorted on the order keys, each
row gets its position within its partition, and a tiny table of partition
sizes (one row per partition) turns those positions into global offsets.

The tagged rows are checkpointed to the shared checkpoint folder before they
are counted and numbered. Both passes then read the same stored rows, so ids
stay dense and unique even when the input plan holds non-deterministic steps
or tasks are retried after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealloom.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_dense_index(df: DataFrame, order: list[Column], name: str = "n",
                     start: int = 0) -> DataFrame:
    """Add ``name``: 0-based (plus ``start``) position of each row in ``order``.

    ``order`` should make the order total where the output must be stable;
    rows that tie on every key get adjacent numbers in an unspecified order.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    checkpoint_root(spark)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id()) \
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)) \
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))) \
        .checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_cnt"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: small by construction.
    return (tagged.join(F.broadcast(offsets.select("_part", "_off")), "_part")
            .withColumn(name, F.col("_off") + F.col("_local") + F.lit(start))
            .drop("_mid", "_part", "_local", "_off"))


def with_group_index(df: DataFrame, groups: list[str], order: list[Column], name: str = "n",
                     start: int = 1) -> DataFrame:
    """Add ``name``: position (from ``start``) of each row within its group in ``order``.

    A window partitioned by the group puts a whole group in one task, so a
    group holding a large share of the rows would stall the job. Here rows are
    range-partitioned on (group, order), which splits a large group over
    several partitions. Each row takes its position within its partition and
    group, plus the number of rows of its group in earlier partitions, read
    from a small table with one row per (partition, group).

    The tagged rows are checkpointed to the shared checkpoint folder: the
    partition statistics and the rows they are joined back to must come from
    one range partitioning, and two separately planned range shuffles may
    sample different boundaries. Rows that tie on every key get adjacent
    numbers in an unspecified order.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    checkpoint_root(spark)
    tagged = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_gpart", F.shiftright(F.col("_mid"), _LOCAL_BITS))
              .withColumn("_glocal", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
              .drop("_mid")
              .checkpoint(eager=True))
    stats = tagged.groupBy("_gpart", *groups).agg(
        F.min("_glocal").alias("_gfirst"), F.count("*").alias("_gcnt"))
    earlier = Window.partitionBy(*groups).orderBy("_gpart") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_gbefore", F.coalesce(F.sum("_gcnt").over(earlier), F.lit(0))) \
        .select(F.col("_gpart").alias("_opart"), *[F.col(g).alias(f"_o_{g}") for g in groups],
                "_gfirst", "_gbefore")
    cond = F.col("_gpart") == F.col("_opart")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    return (tagged.join(offsets, cond)
            .withColumn(name, (F.col("_glocal") - F.col("_gfirst") + F.col("_gbefore") + F.lit(start)))
            .drop("_gpart", "_glocal", "_opart", "_gfirst", "_gbefore", *[f"_o_{g}" for g in groups]))

