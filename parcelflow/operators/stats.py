"""Exact group statistics that stay safe when one group holds a large share of rows.

Rows are first reduced to counts per (group, value), a partial aggregate that
Spark combines map-side, so a hot group becomes one row per distinct value
before anything is shuffled.  The middle value is then found with a
distributed running count: the (group, value) counts are range-partitioned in
value order, so even a group with very many distinct values is spread over
several tasks; each task's share of a group is summed, those few partial sums
give every task its starting offset, and a running count inside each task
(one bounded segment) locates the middle ranks.  No group is ever gathered
into one task or one buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.workspace import cut_lineage


def _group_key(keys: list[str]) -> Column:
    """One non-NULL text key per group (NULL key values form their own group)."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def group_price_stats(df: DataFrame, keys: list[str], value: str = "sale_price") -> DataFrame:
    """Per group: ``sales`` (rows), ``priced`` (non-NULL values), ``median_price``
    (middle value, or the mean of the two middle values), ``mean_price``.

    NULL group keys form their own group.
    """
    spark = df.sparkSession
    counts = (df.select(*keys, _group_key(keys).alias("_g"), F.col(value).alias("_v"))
              .groupBy("_g", "_v", *keys).agg(F.count(F.lit(1)).alias("_n")))
    counts = cut_lineage(counts)
    priced_n = F.when(F.col("_v").isNotNull(), F.col("_n")).otherwise(F.lit(0))
    groups = counts.groupBy("_g", *keys).agg(
        F.sum("_n").cast("bigint").alias("sales"),
        F.sum(priced_n).cast("bigint").alias("priced"),
        F.sum(F.col("_v").cast("double") * F.col("_n")).alias("_total"))

    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(counts.where(F.col("_v").isNotNull()).select("_g", "_v", "_n")
                         .repartitionByRange(n_parts, "_g", "_v")
                         .withColumn("_pid", F.spark_partition_id()))
    # Partial count of each group in each range partition, and the count of
    # the group in all earlier partitions (at most one row per partition).
    seg = ranged.groupBy("_g", "_pid").agg(F.sum("_n").alias("_seg"))
    before = (Window.partitionBy("_g").orderBy("_pid")
              .rowsBetween(Window.unboundedPreceding, -1))
    seg = seg.select("_g", "_pid", F.coalesce(F.sum("_seg").over(before), F.lit(0))
                     .alias("_off"))
    running = (Window.partitionBy("_g", "_pid").orderBy("_v")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (ranged.join(seg, ["_g", "_pid"])
              .withColumn("_hi", F.col("_off") + F.sum("_n").over(running))
              .join(groups.select("_g", "priced"), "_g"))
    lo = F.col("_hi") - F.col("_n") + 1
    k1 = F.floor((F.col("priced") + 1) / 2)
    k2 = F.floor(F.col("priced") / 2) + 1

    def at(k):
        return F.when((lo <= k) & (k <= F.col("_hi")), F.col("_v").cast("double"))

    middle = ranked.groupBy("_g").agg(((F.max(at(k1)) + F.max(at(k2))) / 2)
                                      .alias("median_price"))
    return (groups.join(middle, "_g", "left")
            .select(*keys, "sales", "priced", "median_price",
                    F.when(F.col("priced") > 0, F.col("_total") / F.col("priced"))
                    .alias("mean_price")))


def growth_pct(current, previous):
    """Percentage change; NULL when the previous value is missing or zero."""
    return F.when(previous.isNotNull() & (previous != 0),
                  (current - previous) / previous * 100)
