"""Reading embedding columns in tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has a direction: not null, not all zero, and without null or non-finite parts."""
    vector = F.col(column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return df.where(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def matrix(column: pd.Series | np.ndarray) -> np.ndarray:
    """A column of equally long arrays as one matrix of doubles."""
    return np.array([np.asarray(v, np.float64) for v in column])


def usual_dimension(df: DataFrame, column: str) -> int:
    """The vector length that most rows have (0 for an empty table)."""
    row = df.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), "d").first()
    return row["d"] if row else 0
