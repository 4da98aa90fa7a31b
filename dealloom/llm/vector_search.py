"""Nearest neighbours by multiprobe hashing with p-stable projections.

Vectors are hashed into buckets by a few Gaussian projections, each cut into
cells of equal width. How a neighbour's projections spread around those of a
query follows from how near the query's neighbours are, which a bounded sample
tells. That gives every bucket an estimated chance of holding a given neighbour;
a query visits buckets from the likeliest down until the chances add up to the
wanted share. Several independent tables are searched, their candidates are
merged and ranked by the exact inner product.

All vectors are indexed; only projections and spreads come from the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealloom.llm.blocks import key_runs, met_blocks
from dealloom.llm.shared import kept_table
from dealloom.llm.vectors import matrix, usable_vectors, usual_dimension

TABLES, PROJECTIONS, CELLS = 2, 4, 4
# Share of the neighbours that the visited buckets of all tables should hold.
WANTED = 0.97
SAMPLE = 5_000
BLOCK_ROWS = 4_000

_normal_cdf = np.vectorize(lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2))))


class ProbeIndex:
    """Projections, cell borders and a sample that tells how near a query's neighbours are."""

    def __init__(self, sample: np.ndarray, ids: np.ndarray, total: int, neighbours: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(TABLES, PROJECTIONS, sample.shape[1]))
        spread = np.einsum("tkd,nd->tkn", self.directions, sample)
        # Cells are this wide, from a random offset near the middle; the outer ones are open.
        width = spread.std(axis=2, keepdims=True) + 1e-12
        offset = np.median(spread, axis=2)[..., None] + rng.uniform(-0.25, 0.25, width.shape) * width
        self.borders = offset + width * (np.arange(1, CELLS) - CELLS / 2)
        # The rank among the sample that matches the last wanted neighbour's among all vectors.
        self.sample, self.ids = sample, ids
        self.rank = min(max(1, round(neighbours * len(sample) / max(total, 1))), len(sample))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in every table."""
        projected = np.einsum("tkd,nd->ntk", self.directions, vectors)
        inside = (projected[..., None] >= self.borders[None]).sum(axis=3)
        return inside @ CELLS ** np.arange(PROJECTIONS)[::-1]

    def probes(self, vectors: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per table: which query visits which bucket."""
        products = vectors @ self.sample.T
        products[ids[:, None] == self.ids[None, :]] = -np.inf
        near = np.argpartition(-products, self.rank - 1, axis=1)[:, :self.rank]
        shares = np.maximum(np.take_along_axis(products, near, axis=1), 0) / (vectors ** 2).sum(axis=1, keepdims=True)
        # A neighbour is a part along the query and a rest in any direction; the
        # least part and the largest rest among those known stand for all.
        middle = np.einsum("tkd,nd->ntk", self.directions, vectors * shares.min(axis=1, keepdims=True))
        rest = (self.sample ** 2).sum(axis=1)[near] - shares ** 2 * (vectors ** 2).sum(axis=1, keepdims=True)
        reach = np.linalg.norm(self.directions, axis=2) / math.sqrt(vectors.shape[1])
        spread = (np.sqrt(np.maximum(rest.max(axis=1), 1e-9))[:, None, None] * reach)[..., None]
        below = _normal_cdf((self.borders[None] - middle[..., None]) / spread)
        chance = np.diff(below, axis=3, prepend=0, append=1)
        share = 1 - (1 - WANTED) ** (1 / TABLES)
        for table in range(TABLES):
            buckets = np.ones((len(vectors), 1))
            for k in range(PROJECTIONS):
                buckets = (buckets[:, :, None] * chance[:, table, k][:, None, :]).reshape(len(vectors), -1)
            order = np.argsort(-buckets, axis=1, kind="stable")
            gathered = np.cumsum(np.take_along_axis(buckets, order, axis=1), axis=1)
            visited = np.c_[np.ones(len(vectors), bool), gathered[:, :-1] < share]
            query, rank = np.nonzero(visited)
            yield table, query, order[query, rank]


def _laid(shipped):
    """Each vector in its bucket of every table, and each query in the buckets it visits."""
    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index: ProbeIndex = shipped.value
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start:start + 500]
                vectors = matrix(part["vector"])
                buckets = index.cells(vectors)
                for table in range(TABLES):
                    yield part.drop(columns="is_query").assign(hash_table=table, bucket=buckets[:, table], home=True, guest=False)
                asking = np.flatnonzero(part["is_query"].to_numpy(bool))
                if len(asking):
                    for table, query, bucket in index.probes(vectors[asking], part["vec_id"].to_numpy()[asking]):
                        yield part.iloc[asking[query]].drop(columns="is_query").assign(
                            hash_table=table, bucket=bucket, home=False, guest=True)

    return rows


def best_of(scores: np.ndarray, ids: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the highest scores per row, ties to the smaller id; -inf never counts."""
    count = min(neighbours, scores.shape[1])
    least = -np.partition(-scores, count - 1, axis=1)[:, count - 1]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    keep = np.arange(len(row)) - first < neighbours
    return row[keep], column[keep]


def _ranked(neighbours: int):
    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in key_runs(frames, ["hash_table", "bucket", "block_a", "block_b"]):
            homes, guests = np.flatnonzero(run["as_home"]), np.flatnonzero(run["as_guest"])
            if not len(homes) or not len(guests):
                continue
            vectors, ids = matrix(run["vector"]), run["vec_id"]
            for start in range(0, len(guests), 500):
                part = guests[start:start + 500]
                scores = vectors[part] @ vectors[homes].T
                scores[ids[part][:, None] == ids[homes][None, :]] = -np.inf
                row, column = best_of(scores, ids[homes], neighbours)
                yield pd.DataFrame({"query_id": ids[part][row], "vec_id": ids[homes][column], "score": scores[row, column]})

    return rows


def nearest_vectors(embeddings: DataFrame, is_query, neighbours: int = 20) -> DataFrame:
    """The ``neighbours`` vectors of largest inner product with each query, nearest first.

    ``embeddings`` needs ``vec_id`` (long) and ``embedding``; ``is_query`` is a
    condition that marks the queries among its rows. A query's own row is no
    candidate. Returns ``query_id, rank, vec_id, score``; equal scores are ranked
    by id. Vectors that are null, zero, hold null or non-finite parts, or are not
    as long as most, take no part; nor do rows without an id. Of rows that repeat
    an id one is used. An empty table gives an empty result.
    """
    able = usable_vectors(embeddings.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query")), "vector")
    dimension = usual_dimension(able, "vector")
    able = able.where(F.size("vector") == dimension).dropDuplicates(["vec_id"])
    total = able.count()
    if not total:
        return able.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    share = F.lit(min(1.0, SAMPLE / total) * 1_000_000)
    sample = able.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1_000_000)) < share).select("vec_id", "vector").toPandas()
    known = matrix(sample["vector"]) if len(sample) else np.ones((1, dimension))
    index = able.sparkSession.sparkContext.broadcast(
        ProbeIndex(known, sample["vec_id"].to_numpy() if len(sample) else np.array([-1]), total, neighbours))

    kind = dict(able.dtypes)["vector"]
    laid = able.mapInPandas(_laid(index), f"vec_id long, vector {kind}, hash_table int, bucket int, home boolean, guest boolean")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def candidates(rows: DataFrame) -> DataFrame:
        found = (met_blocks(rows, ["hash_table", "bucket"], "vec_id", BLOCK_ROWS)
                 .mapInPandas(_ranked(neighbours), "query_id long, vec_id long, score double"))
        # A neighbour may come from every table, so as many copies are kept until they are merged.
        return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TABLES * neighbours)
                .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))

    merged = kept_table(candidates(laid))
    # The buckets that a query visits may hold too few vectors. Such queries go on to all that are left.
    full = merged.groupBy("query_id").count().where(F.col("count") >= min(neighbours, total - 1)).select(F.col("query_id").alias("vec_id"))
    short = kept_table(able.where("is_query").select("vec_id").join(full, "vec_id", "left_anti"))
    if total > 1 and not short.isEmpty():
        rows = able.join(short.withColumn("guest", F.lit(True)), "vec_id", "left").select(
            "vec_id", "vector", F.lit(0).alias("hash_table"), F.lit(0).alias("bucket"), F.lit(True).alias("home"),
            F.coalesce("guest", F.lit(False)).alias("guest"))
        merged = merged.join(short.withColumnRenamed("vec_id", "query_id"), "query_id", "left_anti").union(candidates(rows))
    return (merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
