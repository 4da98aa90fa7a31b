"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealloom.session import checkpoint_root, run_folder

# Texts and pages vary from a few bytes to many megabytes, so batches sent to
# Python are bounded by bytes as well as by rows.
BATCH_ROWS = 1_000
BATCH_BYTES = 32 * 1024 * 1024


def bound_batches(spark: SparkSession) -> None:
    """Bound the memory that one Arrow batch of long texts can take in a task."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def kept_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and go on from the copy.

    The copy survives the loss of executors, cuts the lineage, and spares later
    steps from repeating the work behind it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored_table(df: DataFrame, label: str) -> DataFrame:
    """Like ``kept_table`` for wide rows: a compressed Parquet table, read back by column.

    The table lies in a new folder under the shared checkpoint folder.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node of an undirected graph with the smallest id it can reach.

    ``edges`` has two long columns ``a`` and ``b``; loops and repeated edges are
    harmless. Returns ``id, component`` for every node that has a neighbour.

    Each round hangs every node's larger neighbours on its smallest neighbour
    and then does the same among its smaller ones, which keeps the graph
    connected as before and turns it into stars in few rounds. Minima are
    aggregated before the shuffle and neighbour lists are never gathered, so a
    node with very many neighbours is no burden to one task.
    """
    # Edges point from the larger to the smaller id.
    current = kept_table(edges.where("a <> b")
                         .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    for _ in range(max_rounds):
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(low, "u")
        small = (joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", F.col("m").alias("v"))).distinct())
        current = kept_table(small)
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                current.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        state = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
