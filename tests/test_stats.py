"""Exact medians with a hot group, NULL keys and NULL values, against pandas."""

from __future__ import annotations

import random

import pandas as pd

from parcelflow.operators.stats import group_price_stats


def test_group_medians_match_pandas(spark):
    rnd = random.Random(7)
    rows = []
    # One hot group with many distinct values, spread over every range partition.
    rows += [("hot", 1, rnd.randint(0, 50_000)) for _ in range(20_000)]
    rows += [("hot", 1, None) for _ in range(50)]
    rows += [(None, 2, rnd.choice([0, 5, 5, 9])) for _ in range(11)]
    rows += [("even", None, v) for v in (1, 2, 3, 10)]
    rows += [("empty", 3, None)]
    df = spark.createDataFrame(rows, "g string, y int, price bigint")
    got = {(r.g, r.y): (r.sales, r.priced, r.median_price, r.mean_price)
           for r in group_price_stats(df, ["g", "y"], "price").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "y", "price"])
    expected = {}
    for (g, y), part in pdf.groupby(["g", "y"], dropna=False):
        g = None if pd.isna(g) else g
        y = None if pd.isna(y) else int(y)
        vals = part.price.dropna()
        expected[(g, y)] = (len(part), len(vals),
                            float(vals.median()) if len(vals) else None,
                            float(vals.mean()) if len(vals) else None)
    assert got.keys() == expected.keys()
    for k, (s, p, m, mean) in expected.items():
        gs, gp, gm, gmean = got[k]
        assert (gs, gp) == (s, p)
        assert (gm is None and m is None) or abs(gm - m) < 1e-9
        assert (gmean is None and mean is None) or abs(gmean - mean) < 1e-6


def test_lag_and_numbering_match_windows_with_a_hot_group(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from parcelflow.operators.sequences import lag_within, number_within
    rnd = random.Random(3)
    rows = ([("hot", rnd.randint(0, 5000), i) for i in range(20_000)]
            + [(None, rnd.randint(0, 10), i) for i in range(20_000, 20_050)] + [("x", 1, 99_999)])
    df = spark.createDataFrame(rows, "g string, t int, id int")
    order = [F.col("t").asc(), F.col("id").asc()]
    w = Window.partitionBy("g").orderBy(*order)
    cols = ["g", "t", "id", "prev_t", "prev_id", "has_prev", "rn"]
    got = number_within(lag_within(df, ["g"], order, ["t", "id"]), ["g"], order, "rn")
    exp = (df.withColumn("prev_t", F.lag("t").over(w)).withColumn("prev_id", F.lag("id").over(w))
           .withColumn("has_prev", F.lag(F.lit(1)).over(w).isNotNull())
           .withColumn("rn", F.row_number().over(w)))
    assert sorted(map(str, got.select(*cols).collect())) == \
        sorted(map(str, exp.select(*cols).collect()))
