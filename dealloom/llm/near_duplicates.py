"""Near-duplicate documents by b-bit MinHash over word shingles.

1. Each document's set of word shingles is hashed whole. Documents with equal
   sets form one class, and its smallest id stands for it from here on.
2. Minima under many hash functions are cut into bands; classes that agree in
   a whole band are candidates. Of each minimum only the low bits are kept, and
   the packed bits of two candidates, compared by bit counts and corrected for
   chance collisions, estimate their similarity.
3. Candidates whose estimate comes near the threshold are confirmed on their
   full shingle sets, and confirmed links are followed to their smallest id.

The number of bands follows from the threshold: a pair exactly at the threshold
is overlooked with probability ``MISS`` at most. Every group is compared inside
tasks, in bounded blocks; tasks return one row per member, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealloom.llm.blocks import blocked_pairs, key_runs, smallest_reachable
from dealloom.llm.shared import bound_batches, connected_components, kept_table
from dealloom.llm.shingles import mix, shingle_set

MISS = 1e-6
ROWS_PER_BAND = 4
LOW_BITS = 4
LANES_PER_WORD = 64 // LOW_BITS
LANE_ONES = np.uint64(0x1111111111111111)
SIGNATURE_BLOCK = 1_000
TEXT_BLOCK = 300


def band_count(threshold: float) -> int:
    """Bands needed so that a pair at the threshold meets in one but for ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - threshold ** ROWS_PER_BAND))


def _multipliers(count: int) -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minima(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        np.minimum(low, (multipliers[:, None] * shingles[None, start:start + 512]).min(axis=1), out=low)
    return low


def without_copies(texts: list[str | None], width: int = 5, draws: int = 8) -> list[int]:
    """Positions of the texts in a sample that share no minimum with an earlier one.

    Keeps one of each group of near-copies, so that a passage copied many times
    does not weigh on statistics as if it had been written many times.
    """
    multipliers, seen, kept = _multipliers(draws), set(), []
    for i, text in enumerate(texts):
        found = shingle_set(text, width)
        marks = set(zip(range(draws), minima(found, multipliers).tolist())) if len(found) else set()
        if seen.isdisjoint(marks):
            kept.append(i)
        seen |= marks
    return kept


def packed_low_bits(low: np.ndarray) -> np.ndarray:
    """The low bits of each minimum, packed into 64-bit words."""
    words = -(-len(low) // LANES_PER_WORD)
    lanes = np.zeros(words * LANES_PER_WORD, np.uint64)
    lanes[:len(low)] = mix(low) & np.uint64((1 << LOW_BITS) - 1)
    shifts = np.arange(LANES_PER_WORD, dtype=np.uint64) * np.uint64(LOW_BITS)
    return np.bitwise_or.reduce(lanes.reshape(words, LANES_PER_WORD) << shifts, axis=1)


def estimated_similarity(packed: np.ndarray, hashes: int) -> np.ndarray:
    """Similarity of all pairs of packed signatures, corrected for lanes that agree by chance."""
    differing = np.zeros((len(packed), len(packed)), np.int32)
    for word in packed.T:
        bits = word[:, None] ^ word[None, :]
        for step in range(LOW_BITS.bit_length() - 1):
            bits |= bits >> np.uint64(1 << step)
        differing += np.bitwise_count(bits & LANE_ONES)
    chance = 0.5 ** LOW_BITS
    return (1 - differing / hashes - chance) / (1 - chance)


def estimate_floor(threshold: float, hashes: int) -> float:
    """Estimates below this belong to pairs under the threshold, by five standard errors."""
    chance = 0.5 ** LOW_BITS
    agree = threshold + (1 - threshold) * chance
    return threshold - 5 * math.sqrt(agree * (1 - agree) / hashes) / (1 - chance)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of shingle sets have 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.cumsum(shared) - 1
    keep = shared[inverse]
    rows, columns = owner[keep], column[inverse[keep]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(shared.sum()), 8192):
        low, high = np.searchsorted(columns, [start, start + 8192])
        member = np.zeros((len(sets), 8192), np.float32)
        member[rows[low:high], columns[low:high] - start] = 1
        common += member @ member.T
    union = sizes[:, None] + sizes[None, :] - common
    return 100 * common >= percent * union


def _signatures(width: int, threshold: float):
    bands = band_count(threshold)
    multipliers = _multipliers(bands * ROWS_PER_BAND)

    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                found = shingle_set(text, width)
                if len(found):
                    low = minima(found, multipliers)
                    parts = low.reshape(bands, ROWS_PER_BAND)
                    keys = np.arange(bands, dtype=np.uint64)
                    for k in range(ROWS_PER_BAND):
                        keys = mix(keys + parts[:, k])
                    out.append((doc_id, len(found), int(found.sum().view(np.int64)),
                                int(np.bitwise_xor.reduce(mix(found)).view(np.int64)),
                                keys.view(np.int64), packed_low_bits(low).tobytes()))
                else:
                    out.append((doc_id, 0, 0, 0, None, None))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_sum", "set_xor", "bands", "bits"])

    return rows


def _likely_groups(threshold: float):
    hashes = band_count(threshold) * ROWS_PER_BAND
    floor = estimate_floor(threshold, hashes)

    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = [], []
        for run in key_runs(frames, ["band", "block_a", "block_b"]):
            ids = run["doc_id"]
            if len(ids) > 1:
                packed = np.frombuffer(b"".join(run["bits"]), np.uint64).reshape(len(ids), -1)
                a.append(ids)
                b.append(smallest_reachable(ids, estimated_similarity(packed, hashes) >= floor))
                if len(a) >= 2_000:
                    yield _edges(a, b)
                    a, b = [], []
        if a:
            yield _edges(a, b)

    return rows


def _confirmed_groups(width: int, percent: int):
    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in key_runs(frames, ["likely", "block_a", "block_b"]):
            ids = run["doc_id"]
            if len(ids) > 1:
                linked = linked_sets([shingle_set(text, width) for text in run["text"]], percent)
                yield _edges([ids], [smallest_reachable(ids, linked)])

    return rows


def _edges(a: list[np.ndarray], b: list[np.ndarray]) -> pd.DataFrame:
    frame = pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})
    return frame[frame["a"] != frame["b"]]


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per distinct ``doc_id``: ``n_shingles``; ``component_id``,
    the smallest id reachable over links; and ``kept``, true for that id alone.
    Null, empty and blank texts have no shingles and link with nothing. If an id
    comes with several texts, one of them is used. A null id keeps a row of its
    own with a null component and is kept. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    threshold = percent / 100
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = kept_table(texts.where("doc_id is not null").mapInPandas(
        _signatures(width, threshold),
        "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, bits binary"))

    one_each = signed.groupBy("doc_id").agg(F.min(F.struct("n_shingles", "set_sum", "set_xor")).alias("s")).select("doc_id", "s.*")
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = (one_each.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id")))
    standing = signed.join(classes.select(*same_set, F.col("class_id").alias("doc_id")), [*same_set, "doc_id"])

    banded = standing.select("doc_id", "bits", F.explode("bands").alias("band"))
    likely = connected_components(
        blocked_pairs(banded, ["band"], "doc_id", SIGNATURE_BLOCK)
        .mapInPandas(_likely_groups(threshold), "a long, b long"))
    grouped = (texts.join(likely.select(F.col("id").alias("doc_id"), F.col("component").alias("likely")), "doc_id")
               .dropDuplicates(["doc_id"]))
    reach = connected_components(
        blocked_pairs(kept_table(grouped), ["likely"], "doc_id", TEXT_BLOCK)
        .mapInPandas(_confirmed_groups(width, percent), "a long, b long"))

    class_component = (classes.join(reach.withColumnRenamed("id", "class_id"), "class_id", "left")
                       .select(*same_set, F.coalesce("component", "class_id").alias("component_id")))
    found = (one_each.join(class_component, same_set, "left")
             .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
             .withColumn("kept", F.col("doc_id") == F.col("component_id")))
    nameless = texts.where("doc_id is null").select(
        "doc_id", F.lit(None).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"),
        F.lit(True).alias("kept"))
    return found.union(nameless)
