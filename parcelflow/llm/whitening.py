"""Whitening of vectors: uncorrelated components of equal variance."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.numbering import number_rows, stored

BLOCK_ROWS = 8192


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, a small matrix.

    The product has a single block, which one task would compute from all rows.
    So every block of rows is multiplied on its own and the products are added;
    the Python method lacks this parameter.
    """
    turned = matrix.transpose()._java_matrix_wrapper
    product = turned.call("multiply", matrix._java_matrix_wrapper._java_model, matrix.numRowBlocks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project ``vectors`` (vec_id, vector: array of whole numbers) on their scaled main components.

    Returns one row per vector and component, the one with the largest variance
    first: vec_id, component (from 1), n (vectors), deviation (n^2 times the
    vector's squared distance from the mean, exact), whitened, explained (the
    component's share of all variance) and identity_error (how far the result's
    covariance is from the identity at most).

    Short vectors are filled up with zeros.  Repeated rows count each.  Directions
    without variance can't be scaled and are left out, so equal vectors, a single
    one or an empty table give no rows.
    """
    spark = vectors.sparkSession
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    table = stored(vectors.select(F.lit(0).alias("all"), "vec_id", "vector"), "vectors")
    n, size = table.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not size:
        return spark.createDataFrame([], schema)
    sums = dict(table.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x")).collect())
    # n times a centred vector: whole numbers, so nothing is lost to the size of the mean.
    shifted = F.transform(F.lit([sums[i] for i in range(size)]), lambda total, i:
                          F.coalesce(F.get("vector", i), F.lit(0)) * n - total)
    square = F.aggregate("shifted", F.lit(0).cast("decimal(38,0)"), lambda total, x:
                         (total + x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).cast("decimal(38,0)"))
    rows = stored(number_rows(table, "all", ["vec_id"]).withColumn("shifted", shifted).select(
        "place", "vec_id", square.alias("deviation"), F.transform("shifted", lambda x: x / n).alias("centred")),
        "centred-vectors")
    indexed = MLUtils.convertVectorColumnsFromML(
        rows.select("place", array_to_vector("centred").alias("vector")), "vector")
    matrix = IndexedRowMatrix(indexed, n, size).toBlockMatrix(BLOCK_ROWS, size)
    variance, directions = np.linalg.eigh(_scatter(matrix) / n)
    main = [i for i in np.argsort(-variance)[:components] if variance[i] > variance.max() * 1e-12]
    if not main:
        return spark.createDataFrame([], schema)
    scaled = directions[:, main] / np.sqrt(variance[main])
    whitening = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), DenseMatrix(size, len(main), scaled.ravel("F")))], 1), size, len(main))
    projected = matrix.multiply(whitening)
    error = float(np.abs(_scatter(projected) / n - np.eye(len(main))).max())
    share = F.lit([float(variance[i] / variance.sum()) for i in main])
    found = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF(
        "place long, whitened array<double>")
    return (rows.select("place", "vec_id", "deviation").join(found, "place")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(share, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
