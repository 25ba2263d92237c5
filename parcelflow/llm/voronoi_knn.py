"""Exact top-k search by inner product over Voronoi cells."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.workspace import cut_lineage

PIVOTS = 256
# Vectors of a cell that one task compares with its queries.
BLOCK_ROWS = 20_000


def _rows(column: pd.Series, size: int) -> np.ndarray:
    """Vectors as rows of a matrix, short ones filled up with zeros."""
    out = np.zeros((len(column), size))
    for i, x in enumerate(column):
        out[i, :len(x)] = x
    return out


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both have vec_id (long) and vector (array of whole numbers whose products stay
    below 2^53, so that they are exact).  Returns query_id, rank from 1, vec_id
    and score; ties go to the smaller vec_id and a query never finds its own id.
    Fewer rows give shorter lists and empty tables none.

    Every vector belongs to the nearest of some pivots.  A cell's size and
    radius bound the products of its members with a query from both sides:
    the lower bounds show what the k-th best product is at least, and only cells
    whose upper bound reaches it get the query.  Large cells are cut into
    blocks, so a group of equal vectors is shared out among tasks.
    """
    spark = vectors.sparkSession
    size = vectors.agg(F.max(F.size("vector"))).first()[0]
    schema = "query_id long, rank int, vec_id long, score long"
    if not size:
        return spark.createDataFrame([], schema)
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
    pivots = np.unique(_rows(drawn["vector"], size), axis=0)

    def assign(batches):
        for part in batches:
            rows = _rows(part["vector"], size)
            away = (rows ** 2).sum(1)[:, None] - 2 * rows @ pivots.T + (pivots ** 2).sum(1)
            cell = away.argmin(1)
            yield part.assign(cell=cell, away=np.sqrt(((rows - pivots[cell]) ** 2).sum(1)))

    placed = cut_lineage(vectors.select("vec_id", "vector").mapInPandas(
        assign, "vec_id long, vector array<long>, cell int, away double"))
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")) \
        .orderBy("cell").toPandas()
    centres, held = pivots[cells["cell"]], cells["n"].to_numpy()
    blocks = [math.ceil(n / BLOCK_ROWS) for n in held]

    def send(batches):
        """Each query once for every block that may hold one of its results."""
        for part in batches:
            rows = _rows(part["vector"], size)
            middle = rows @ centres.T
            spread = np.sqrt((rows ** 2).sum(1))[:, None] * cells["radius"].to_numpy() * (1 + 1e-9) + 1e-3
            low = middle - spread
            order = np.argsort(-low, axis=1)
            # One more than k, as the query itself may be among them.
            enough = (np.cumsum(held[order], axis=1) > k).argmax(1)
            least = np.take_along_axis(low, order, 1)[np.arange(len(rows)), enough]
            if held.sum() <= k:
                least[:] = -np.inf
            query, cell = np.nonzero(middle + spread >= least[:, None])
            times = np.array(blocks)[cell]
            block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            again = part.iloc[np.repeat(query, times)]
            yield pd.DataFrame({"query_id": again["vec_id"], "vector": again["vector"],
                                "cell": np.repeat(cells["cell"].to_numpy()[cell], times), "block": block})

    asked = queries.select("vec_id", "vector").mapInPandas(
        send, "query_id long, vector array<long>, cell int, block int")
    split = F.broadcast(spark.createDataFrame(
        list(zip(cells["cell"].tolist(), blocks)), "cell int, blocks int"))
    stored = placed.join(split, "cell").select(
        "cell", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), "vec_id", "vector")

    def solve(data: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(data) and len(wanted):
            data = data.sort_values("vec_id")
            ids, table = data["vec_id"].to_numpy(), _rows(data["vector"], size).T
            for at in range(0, len(wanted), 256):
                some = wanted.iloc[at:at + 256]
                for query, scores in zip(some["query_id"], _rows(some["vector"], size) @ table):
                    scores = np.where(ids == query, -np.inf, scores)
                    if len(scores) > k:
                        last = np.partition(scores, -k)[-k]
                        near = np.flatnonzero(scores >= last)
                    else:
                        near = np.arange(len(scores))
                    best = near[np.argsort(-scores[near], kind="stable")][:k]
                    found += [(query, ids[i], scores[i]) for i in best if scores[i] > -np.inf]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    local = (stored.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block"))
             .applyInPandas(solve, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
