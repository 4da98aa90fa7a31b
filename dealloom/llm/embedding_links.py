"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Two unit vectors with cosine c lie at squared distance 2 - 2c. Vectors are
turned onto their principal axes, and the axes are dealt out to a few blocks.
If the whole squared distance of a pair is within its budget, then at least one
block's share is within the budget's equal part. Each block is therefore joined
alone: vectors are laid on a grid over the block's leading axis, each is sent to
the cells its range touches, and pairs within the block's budget are found by
one small matrix product. The union over the blocks holds every link; each
candidate is confirmed by its cosine in double precision and counted only in
the first block that finds it.

The result is exact: the axes only decide how much work is saved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealloom.llm.blocks import key_runs, met_blocks, smallest_reachable
from dealloom.llm.shared import connected_components, kept_table
from dealloom.llm.vectors import matrix, usable_vectors, usual_dimension

SUBSPACES = 4
# Vectors that the axes are fitted on; the result does not depend on them.
AXES_SAMPLE = 10_000
BLOCK_ROWS = 2_000
SLACK = 1e-9


def principal_axes(sample: np.ndarray, dimension: int) -> np.ndarray:
    """Orthogonal axes as columns, those of most variance first."""
    if len(sample) < 2:
        return np.eye(dimension)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    return np.linalg.eigh(np.cov(unit.T).reshape(dimension, dimension))[1][:, ::-1]


def _cells(axes: np.ndarray, radius: float, blocks: int):
    """Per vector and subspace: its own cell, and the cells that its range touches."""
    width = 2 * radius

    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            vectors = matrix(frame["vector"])
            lead = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ axes[:, :blocks]
            own = np.floor(lead / width).astype(np.int32)
            low = np.floor((lead - radius - SLACK) / width).astype(np.int32)
            high = np.floor((lead + radius + SLACK) / width).astype(np.int32)
            for block in range(blocks):
                for step in range(3):
                    cell = low[:, block] + step
                    inside = cell <= high[:, block]
                    if inside.any():
                        yield frame[inside].assign(subspace=block, cell=cell[inside],
                                                   home=(cell == own[:, block])[inside])

    return rows


def _links(axes: np.ndarray, blocks: int, cosine: float):
    budget = (2 - 2 * cosine) / blocks + SLACK
    parts = [axes[:, b::blocks] for b in range(blocks)]

    def within(unit: np.ndarray, others: np.ndarray, block: int) -> np.ndarray:
        x, y = unit @ parts[block], others @ parts[block]
        return (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * x @ y.T <= budget

    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in key_runs(frames, ["label", "subspace", "cell", "block_a", "block_b"]):
            ids, homes, guests = run["vec_id"], np.flatnonzero(run["as_home"]), np.flatnonzero(run["as_guest"])
            if not len(homes) or len(guests) < 2:
                continue
            vectors = matrix(run["vector"])
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            subspace = int(run["subspace"][0])
            near = within(unit[homes], unit[guests], subspace)
            near &= ids[homes][:, None] != ids[guests][None, :]
            homes, guests = homes[near.any(axis=1)], guests[near.any(axis=0)]
            if not len(homes):
                continue
            linked = unit[homes] @ unit[guests].T >= cosine
            linked &= within(unit[homes], unit[guests], subspace) & (ids[homes][:, None] != ids[guests][None, :])
            new = linked.copy()
            for earlier in range(subspace):
                new &= ~within(unit[homes], unit[guests], earlier)
            # Home and guest copies of a vector are one node of the group's graph.
            members = np.unique(np.r_[homes, guests])
            graph = np.zeros((len(members), len(members)), bool)
            graph[np.ix_(np.searchsorted(members, homes), np.searchsorted(members, guests))] = linked
            counts = np.zeros(len(members), np.int64)
            counts[np.searchsorted(members, homes)] = new.sum(axis=1)
            yield pd.DataFrame({"vec_id": ids[members], "n_links": counts,
                                "reach": smallest_reachable(ids[members], graph | graph.T)})

    return rows


def linked_embeddings(embeddings: DataFrame, cosine: float = 0.93, subspaces: int = SUBSPACES) -> DataFrame:
    """Link vectors with equal labels whose cosine is at least ``cosine``.

    ``embeddings`` needs ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label``; other columns are ignored. Returns one row per distinct vec_id:
    ``n_links``, the other vectors linked directly; ``component_id``, the
    smallest id reachable over links; ``kept``, true for that id alone.
    Vectors that are null, zero, hold null or non-finite parts, have a null
    label, or are not as long as most, link with nothing. Of rows that repeat a
    vec_id one is used. Rows without a vec_id are left out. An empty table gives
    an empty result.
    """
    named = embeddings.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.col("label"))
    able = usable_vectors(named.where("label is not null"), "vector")
    dimension = usual_dimension(able, "vector")
    ids = named.select("vec_id").distinct()
    if not dimension:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    able = able.where(F.size("vector") == dimension).dropDuplicates(["vec_id"])
    sample = able.select("vector").limit(AXES_SAMPLE).toPandas()
    subspaces = min(subspaces, dimension)
    axes = principal_axes(matrix(sample["vector"]), dimension)
    radius = float(np.sqrt((2 - 2 * cosine) / subspaces))

    fields = ", ".join(f"{name} {kind}" for name, kind in able.dtypes)
    laid = able.mapInPandas(_cells(axes, radius, subspaces), f"{fields}, subspace int, cell int, home boolean")
    met = met_blocks(laid.withColumn("guest", F.lit(True)), ["label", "subspace", "cell"], "vec_id", BLOCK_ROWS)
    found = kept_table(met.mapInPandas(_links(axes, subspaces, cosine), "vec_id long, n_links long, reach long"))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    reach = connected_components(found.select(F.col("vec_id").alias("a"), F.col("reach").alias("b")))
    return (ids.join(counts, "vec_id", "left").join(reach.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
