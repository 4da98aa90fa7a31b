"""String similarity used to score merchant names and addresses.

The ratio is Ratcliff/Obershelp's: 2*M / (len(a) + len(b)), M the characters
matched by taking the longest common block (earliest in ``a``, then in ``b``)
and recursing on both sides; 1.0 for two empty strings. It is case-sensitive
and not symmetric. The standard library's SequenceMatcher computes exactly
this when its junk heuristic is off. It runs as an Arrow-batched pandas UDF;
callers score each distinct pair once and join the score back.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def ratio(a: str | None, b: str | None) -> float | None:
    if a is None or b is None:
        return None
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def _ratio_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([ratio(x, y) for x, y in zip(a, b)], dtype="float64")


_udf = None


def similarity(a: Column, b: Column) -> Column:
    """ratio(a, b) as an Arrow-batched pandas UDF (built on first use)."""
    global _udf
    if _udf is None:
        # Scoring is deterministic, but marking it otherwise stops the optimiser
        # from copying the Python call into several places of the plan.
        _udf = pandas_udf(_ratio_batch, "double").asNondeterministic()
    return _udf(a, b)


def _ratio_lists(many: pd.Series, one: pd.Series) -> pd.Series:
    return pd.Series([[ratio(a, b) for a in each] for each, b in zip(many, one)], dtype=object)


_list_udf = None


def similarities(many: Column, one: Column) -> Column:
    """ratio(a, one) for each text ``a`` of an array, in the array's order."""
    global _list_udf
    if _list_udf is None:
        _list_udf = pandas_udf(_ratio_lists, "array<double>").asNondeterministic()
    return _list_udf(many, one)


def spread_for_scoring(df: DataFrame) -> DataFrame:
    """Spread rows evenly before they are scored.

    Scoring is CPU-bound Python work on few bytes, so adaptive execution would
    merge the rows into very few tasks. The number of tasks follows the shuffle
    setting, so that tasks stay small on large inputs, and is at least the
    number of task slots.
    """
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism,
                              int(spark.conf.get("spark.sql.shuffle.partitions"))))


def score_pairs(df: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """Add ``out`` = ratio(a, b), computing each distinct (a, b) pair once."""
    pairs = spread_for_scoring(
        df.select(F.col(a).alias("_sa"), F.col(b).alias("_sb"))
        .where(F.col("_sa").isNotNull() & F.col("_sb").isNotNull()).dropDuplicates())
    scored = pairs.withColumn(out, similarity(F.col("_sa"), F.col("_sb")))
    return df.join(scored, (F.col(a) == F.col("_sa")) & (F.col(b) == F.col("_sb")), "left") \
        .drop("_sa", "_sb")
