"""Whitening of embeddings: rotate and scale vectors so that their covariance is the identity.

Embeddings of one model tend to crowd into few directions, which makes all of them look alike.
Whitened vectors spread evenly, so distances between them tell more.

Spark's distributed ``BlockMatrix`` does the heavy part: centred rows become blocks, the product
with their own transpose gives the scatter matrix, and a second product projects all rows.  Only
matrices as wide as a vector come to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.session import materialize

BLOCK = 1024
# Partial products of the scatter matrix are made in this many groups of row blocks.
SCATTER_GROUPS = 64


class Whitening(NamedTuple):
    """Whitened rows and the fit.  Components are numbered from 0 here, by falling variance."""

    rows: DataFrame
    n: int
    sums: list  # exact for whole numbers
    variances: np.ndarray
    total_variance: float
    components: np.ndarray  # one column each
    identity_error: float


def whiten(rows: DataFrame, vector: str, components: int | None = None) -> Whitening:
    """Add ``whitened`` (array<double>) to ``rows``, fitted on all of them.

    Rows whose ``vector`` is null or holds null or non-finite entries are left out.  A shorter
    vector counts as if zeros followed.  Directions in which the rows do not vary cannot be scaled,
    so ``whitened`` may be shorter than ``components``; it is empty if all rows are equal or there
    is just one.  Equal rows stay separate rows.  Other columns are kept, but one already named
    ``whitened`` is replaced.

    ``identity_error`` is the largest entry of the whitened rows' covariance minus the identity,
    without sign.
    """
    spark = rows.sparkSession
    whole = isinstance(rows.schema[vector].dataType.elementType, T.IntegralType)
    numbers = F.col(vector).cast("array<long>" if whole else "array<double>")
    finite = F.forall(numbers.cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Packing the row keeps its columns apart from those needed here, whatever they are called.
    packed = rows.filter(finite).select(F.struct(*(F.col(f"`{c}`") for c in rows.columns if c != "whitened")).alias("row"), numbers.alias("v"))
    placed = materialize(packed.withColumn("place", F.monotonically_increasing_id()))

    sums = [r["sum(col)"] for r in placed.select(F.posexplode("v")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()]
    tasks = {r.task: r.n for r in placed.groupBy(F.shiftright("place", 33).alias("task")).agg(F.count("*").alias("n")).collect()}
    n = sum(tasks.values())
    if not sums:
        same = placed.select("row.*", F.array().cast("array<double>").alias("whitened"))
        return Whitening(same, n, sums, np.zeros(0), 0.0, np.zeros((0, 0)), 0.0)

    # Rows are numbered without gaps: a task's first row follows the last one of the task before.
    order = sorted(tasks)
    first = dict(zip(order, np.cumsum([0, *(tasks[t] for t in order)]).tolist()))
    starts = F.broadcast(spark.createDataFrame(list(first.items()), "task long, first long"))  # one row a task
    indexed = placed.join(starts, F.shiftright("place", 33) == F.col("task")).select(
        (F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("index"), "row", "v"
    )
    means = F.lit([s / n for s in sums])
    centred = F.zip_with(F.col("v").cast("array<double>"), means, lambda x, mean: F.coalesce(x, F.lit(0.0)) - mean)
    blocks = _blocks(indexed.select("index", array_to_vector(centred).alias("vector")), n, len(sums))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)  # used four times; lost blocks are made again
    try:
        return _whiten_blocks(blocks, indexed, n, sums, components)
    finally:
        blocks._java_matrix_wrapper._java_model.blocks().unpersist(False)


def _whiten_blocks(blocks: BlockMatrix, indexed: DataFrame, n: int, sums: list, components: int | None) -> Whitening:
    variances, directions = np.linalg.eigh(_covariance(blocks, n))
    variances, directions = variances[::-1], directions[:, ::-1]
    total = float(variances.sum())
    varying = int((variances > variances[0] * len(sums) * np.finfo(float).eps).sum()) if variances[0] > 0 else 0
    kept = min(varying, components or varying)
    if not kept:
        same = indexed.select("row.*", F.array().cast("array<double>").alias("whitened"))
        return Whitening(same, n, sums, variances[:0], total, directions[:, :0], 0.0)

    projected = _times(blocks, _spread(indexed.sparkSession, directions[:, :kept] / np.sqrt(variances[:kept])))
    error = float(np.abs(_covariance(projected, n) - np.eye(kept)).max())
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model).toDF("index", "vector")
    found = materialize(found.select("index", vector_to_array("vector").alias("whitened")))
    whitened = indexed.select("index", "row").join(found, "index").select("row.*", "whitened")
    return Whitening(whitened, n, sums, variances[:kept], total, directions[:, :kept], error)


def _blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """Blocks of rows given as ``index, vector``."""
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector"), n, width).toBlockMatrix(BLOCK, BLOCK)


def _covariance(centred: BlockMatrix, n: int) -> np.ndarray:
    """Covariance of centred rows; as large as a row is wide, squared."""
    return _times(centred.transpose(), centred, SCATTER_GROUPS).toLocalMatrix().toArray() / n


def _times(left: BlockMatrix, right: BlockMatrix, groups: int = 1) -> BlockMatrix:
    """The product; ``groups`` spreads the sum over the inner dimension over that many tasks.

    Python's ``BlockMatrix.multiply`` has no such argument, and without it a product that is one
    block large is made in one task.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _spread(spark, matrix: np.ndarray) -> BlockMatrix:
    """A local matrix as blocks."""
    cut = [
        ((i, j), matrix[i * BLOCK : (i + 1) * BLOCK, j * BLOCK : (j + 1) * BLOCK])
        for i in range(-(-matrix.shape[0] // BLOCK)) for j in range(-(-matrix.shape[1] // BLOCK))
    ]
    blocks = [(at, DenseMatrix(*part.shape, part.flatten(order="F"))) for at, part in cut]
    return BlockMatrix(spark.sparkContext.parallelize(blocks, 1), BLOCK, BLOCK, *matrix.shape)
