"""Comparing the members of groups inside tasks, in blocks of bounded size.

A similarity join ends in groups whose members must be compared with each
other. Most groups hold a few rows, some may hold a large share of the table.
``blocked_pairs`` cuts each group into blocks and deals out every pair of
blocks on its own, so no task gets more than two blocks of a group at once;
``key_runs`` then hands a task one such unit after another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def blocked_pairs(df: DataFrame, keys: list[str], id_column: str, rows: int) -> DataFrame:
    """Deal out the groups of ``df`` by ``keys`` as pairs of blocks of about ``rows`` rows.

    Groups of one row are dropped. Adds ``block_a <= block_b``; any two rows of
    a group meet under at least one (keys, block_a, block_b), and the rows come
    sorted by these columns. A group of n blocks repeats its rows n times.
    """
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / F.lit(rows)).cast("int")
    cut = (df.join(sizes, keys)
           .withColumn("_own", F.pmod(F.xxhash64(id_column), blocks).cast("int"))
           .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .withColumn("block_a", F.least("_own", "_other"))
           .withColumn("block_b", F.greatest("_own", "_other"))
           .drop("_n", "_own", "_other"))
    unit = [*keys, "block_a", "block_b"]
    return cut.repartition(*unit).sortWithinPartitions(*unit)


def met_blocks(df: DataFrame, keys: list[str], id_column: str, rows: int) -> DataFrame:
    """Deal out groups whose ``home`` rows are to be compared with their ``guest`` rows.

    Like ``blocked_pairs``, but every home block meets every guest block once: a
    home row goes out with all guest blocks and a guest row with all home
    blocks. Adds ``as_home`` and ``as_guest``, the roles a copy has in its unit.
    Groups that lack one of the roles are dropped.
    """
    sizes = df.groupBy(*keys).agg(F.count_if("home").alias("_h"), F.count_if("guest").alias("_g")).where("_h > 0 and _g > 0")
    count = {side: F.ceil(F.col(side) / F.lit(rows)).cast("int") for side in ("_h", "_g")}
    own = {side: F.pmod(F.xxhash64(id_column), count[side]).cast("int") for side in count}
    every = {side: F.sequence(F.lit(0), count[side] - 1) for side in count}
    none = F.array().cast("array<struct<a:int,b:int>>")
    met = F.array_union(
        F.when(F.col("home"), F.transform(every["_g"], lambda b: F.struct(own["_h"].alias("a"), b.alias("b")))).otherwise(none),
        F.when(F.col("guest"), F.transform(every["_h"], lambda a: F.struct(a.alias("a"), own["_g"].alias("b")))).otherwise(none))
    unit = [*keys, "block_a", "block_b"]
    return (df.join(sizes, keys).withColumn("_at", F.explode(met))
            .withColumn("block_a", F.col("_at.a")).withColumn("block_b", F.col("_at.b"))
            .withColumn("as_home", F.col("home") & (F.col("block_a") == own["_h"]))
            .withColumn("as_guest", F.col("guest") & (F.col("block_b") == own["_g"]))
            .drop("_h", "_g", "_at", "home", "guest")
            .repartition(*unit).sortWithinPartitions(*unit))


def key_runs(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Yield the columns of each run of rows with equal ``keys`` in sorted batches."""
    held: dict[str, np.ndarray] | None = None
    for frame in frames:
        if not len(frame):
            continue
        columns = {c: frame[c].to_numpy() for c in frame.columns}
        if held is not None:
            columns = {c: np.concatenate([held[c], v]) for c, v in columns.items()}
        n = len(columns[keys[0]])
        changed = np.zeros(n - 1, bool)
        for key in keys:
            changed |= columns[key][1:] != columns[key][:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield {c: v[start:end] for c, v in columns.items()}
        held = {c: v[cuts[-1]:] for c, v in columns.items()}
    if held is not None:
        yield held


def smallest_reachable(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For a boolean link matrix over ``ids``, the smallest id each row can reach."""
    label = ids.copy()
    top = np.iinfo(np.int64).max
    while True:
        best = np.minimum(label, np.where(linked, label[None, :], top).min(axis=1))
        if np.array_equal(best, label):
            return label
        label = best
