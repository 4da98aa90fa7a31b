"""Whitening of embeddings with distributed block matrices.

Rows are centred, indexed and laid out as blocks of a ``BlockMatrix``. The
product of its transpose with itself gives the scatter matrix, whose few entries
are decomposed on the driver; one more product with the whitening matrix projects
every row. Repeated vectors count once when the matrix is fitted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealloom.llm.shared import kept_table
from dealloom.llm.vectors import usual_dimension
from dealloom.operators.ids import with_dense_index

# Entries of a block, 8 MB of them. Each block costs a good part of a second whatever its size.
BLOCK_ENTRIES = 1 << 20
# Directions with less than this share of the largest variance hold rounding errors only.
LEAST_VARIANCE = 1e-9


class Whitening(NamedTuple):
    """What was learnt: ``fitted`` distinct vectors, their ``sums`` per dimension, and per component its share of the variance.

    ``identity_error`` is the largest absolute difference between the covariance
    of the whitened vectors and the identity.
    """

    fitted: int
    sums: list
    explained: list[float]
    identity_error: float


def _blocks(rows: DataFrame, centred: Column, count: int, width: int) -> BlockMatrix:
    """The centred rows as a block matrix; rows that are left out are zero."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, count, width).toBlockMatrix(max(1, BLOCK_ENTRIES // width), width)


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix. Each block gets a task of its own, for which the Python method has no argument."""
    splits = -(-blocks.numRows() // blocks.rowsPerBlock)
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whitened_vectors(df: DataFrame, id_column: str, vector_column: str,
                     components: int = 16) -> tuple[DataFrame, Whitening]:
    """The rows of ``df`` with ``whitened``, their first ``components`` principal components at unit variance.

    Components are ordered by falling variance; the largest entry of each is
    positive. There are fewer if the vectors vary in fewer directions, and none if
    all are equal. The covariance is that of the distinct vectors. Sums of whole
    numbers are exact.

    Rows are left out if their vector is null, holds null or non-finite entries, or
    has another length than most. Repeated ids and rows stay. A column called
    ``whitened`` is replaced.
    """
    spark = df.sparkSession
    names = [c for c in df.columns if c != "whitened"]
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    usable = df.where(F.col(vector_column).isNotNull() & finite)
    width = usual_dimension(usable, vector_column)
    if not width:
        return df.limit(0).select(*names, F.array().cast("array<double>").alias("whitened")), Whitening(0, [], [], 0.0)
    own = usable.where(F.size(vector_column) == width).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.struct(*names).alias("row"))
    rows = with_dense_index(own, [F.col("id").asc_nulls_first(), F.xxhash64("vector")], "index")
    # The first row with each vector stands for it.
    fitted = kept_table(rows.groupBy("vector").agg(F.min("index").alias("index")))
    n, count = fitted.count(), rows.count()
    sums = [s for _, s in sorted(fitted.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect())]
    centred = F.zip_with("vector", F.lit(sums), lambda x, s: (x * F.lit(n) - s) / F.lit(n))

    fit_blocks = _blocks(fitted, centred, count, width)
    values, directions = np.linalg.eigh(_scatter(fit_blocks) / n)
    kept = [i for i in np.argsort(-values) if values[i] > LEAST_VARIANCE * values.max()][:components]
    if not kept:
        return (rows.select("row.*", F.array().cast("array<double>").alias("whitened")), Whitening(n, sums, [], 0.0))
    directions = directions[:, kept]
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), range(len(kept))])
    scaled = directions / np.sqrt(values[kept])
    whitening = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), DenseMatrix(width, len(kept), scaled.ravel(order="F")))], 1), width, len(kept))

    covariance = _scatter(fit_blocks.multiply(whitening)) / n
    projected = _blocks(rows, centred, count, width).multiply(whitening).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    whitened = rows.join(found.select("index", vector_to_array("vector").alias("whitened")), "index").select("row.*", "whitened")
    return whitened, Whitening(n, sums, (values[kept] / values.sum()).tolist(),
                               float(np.abs(covariance - np.eye(len(kept))).max()))
