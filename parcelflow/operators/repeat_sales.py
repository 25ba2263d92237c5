"""Repeat-sales price index per region.

For consecutive sales of one property, ``ln(p2/p1) = b(y2) - b(y1) + e``.  The
least-squares index per region needs only the normal equations, whose entries
are sums over pairs per (region, year, year): those are computed as Spark
aggregates, so each region arrives at the solver as at most years x years
numbers however many pairs it has.  The small solve then runs per region in
``applyInPandas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.operators.analytics import sale_pairs
from parcelflow.operators.dimensions import dominant_region
from parcelflow.operators.joins import lookup_join

INDEX_SCHEMA = T.StructType([
    T.StructField("gccsa_name", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("index", T.DoubleType()), T.StructField("pairs", T.LongType())])


def _solver(base_year: int):
    def solve(pdf):
        import numpy as np
        import pandas as pd

        region = pdf["gccsa_name"].iloc[0]
        years = sorted(set(pdf["y1"]).union(pdf["y2"]))
        # Years linked to the base year through a chain of pairs.
        adj = {y: set() for y in years}
        for a, b in zip(pdf["y1"], pdf["y2"]):
            adj[a].add(b)
            adj[b].add(a)
        if base_year not in adj:
            return pd.DataFrame(columns=[f.name for f in INDEX_SCHEMA.fields])
        seen, todo = {base_year}, [base_year]
        while todo:
            for nb in adj[todo.pop()]:
                if nb not in seen:
                    seen.add(nb)
                    todo.append(nb)
        free = sorted(y for y in seen if y != base_year)
        pos = {y: i for i, y in enumerate(free)}
        a = np.zeros((len(free), len(free)))
        rhs = np.zeros(len(free))
        pair_count = {y: 0 for y in seen}
        for y1, y2, n, s in zip(pdf["y1"], pdf["y2"], pdf["n"], pdf["s"]):
            if y1 not in seen:
                continue
            pair_count[y1] += n
            pair_count[y2] += n
            # residual r = ln ratio - b(y2) + b(y1); gradient terms per pair
            for y, sign in ((y2, 1.0), (y1, -1.0)):
                if y in pos:
                    rhs[pos[y]] += sign * s
                    for z, sz in ((y2, 1.0), (y1, -1.0)):
                        if z in pos:
                            a[pos[y], pos[z]] += sign * sz * n
        b = np.linalg.solve(a, rhs) if free else np.zeros(0)
        rows = [(region, base_year, 100.0, pair_count[base_year])]
        rows += [(region, y, float(100.0 * np.exp(b[pos[y]])), pair_count[y]) for y in free]
        return pd.DataFrame(rows, columns=[f.name for f in INDEX_SCHEMA.fields])

    return solve


def repeat_sales_index(staged: DataFrame, seed: DataFrame, base_year: int = 2001) -> DataFrame:
    """Yearly index (base year = 100) per region from consecutive sales of one property.

    Pairs need positive prices and different contract years; the region is
    that of the later sale's postcode (NULL its own group).
    """
    regions = dominant_region(seed).select("postcode", "gccsa_name")
    pairs = (sale_pairs(staged)
             .where((F.col("prev_price") > 0) & (F.col("sale_price") > 0))
             .withColumn("y1", F.year("prev_contract_date"))
             .withColumn("y2", F.year("contract_date"))
             .where(F.col("y1") < F.col("y2")))
    pairs = lookup_join(pairs, regions, "postcode", "left")
    stats = pairs.groupBy("gccsa_name", "y1", "y2").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.log(F.col("sale_price") / F.col("prev_price"))).alias("s"))
    return stats.groupBy("gccsa_name").applyInPandas(_solver(base_year), INDEX_SCHEMA)
