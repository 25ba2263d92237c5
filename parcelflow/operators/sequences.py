"""Ordered operations within groups that stay safe when one group is very large.

``lag`` and running row numbers per group are usually a window partitioned by
the group, which puts a whole group into one task.  Here the rows are instead
range-partitioned by (group, ordering): a large group is cut into several
contiguous sorted segments on different tasks.  Each segment is handled by
a window over (segment, group) - bounded by the segment's size - and the seams
are mended from a small table of per-segment tails and counts (at most one row
per segment of a group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.workspace import cut_lineage


def _segments(df: DataFrame, groups: list[str], order: list[Column]) -> DataFrame:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    g = F.to_json(F.struct(*[F.col(c) for c in groups]))
    return cut_lineage(df.withColumn("_g", g).repartitionByRange(n, F.col("_g"), *order)
                       .withColumn("_pid", F.spark_partition_id()))


def lag_within(df: DataFrame, groups: list[str], order: list[Column],
               cols: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols`` (the previous row of the same group in
    ``order``) and ``has_prev`` (whether there is one)."""
    seg = _segments(df, groups, order)
    w = Window.partitionBy("_pid", "_g").orderBy(*order)
    inner = seg.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        inner = inner.withColumn(f"prev_{c}", F.lag(c).over(w))
    # Last row of every segment, then for each segment the previous segment's last row.
    tails = (inner.withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy("_pid", "_g")))
             .where(F.col("_rn") == F.col("_cnt"))
             .select("_g", "_pid", *[F.col(c).alias(f"_tail_{c}") for c in cols]))
    seam = Window.partitionBy("_g").orderBy("_pid")
    carry = tails.select("_g", "_pid", F.lag(F.lit(1)).over(seam).alias("_seam_prev"),
                         *[F.lag(f"_tail_{c}").over(seam).alias(f"_seam_{c}") for c in cols])
    joined = inner.join(carry, ["_g", "_pid"], "left")
    first = F.col("_rn") == 1
    out = joined.withColumn("has_prev", F.when(first, F.col("_seam_prev").isNotNull())
                            .otherwise(F.lit(True)))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.when(first, F.col(f"_seam_{c}"))
                             .otherwise(F.col(f"prev_{c}")))
    return out.drop("_g", "_pid", "_rn", "_seam_prev", *[f"_seam_{c}" for c in cols])


def number_within(df: DataFrame, groups: list[str], order: list[Column],
                  name: str = "row_number") -> DataFrame:
    """Add the 1-based position of each row within its group in ``order``."""
    seg = _segments(df, groups, order)
    w = Window.partitionBy("_pid", "_g").orderBy(*order)
    inner = seg.withColumn("_rn", F.row_number().over(w))
    sizes = seg.groupBy("_g", "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_g", "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_off"))
    return (inner.join(offsets, ["_g", "_pid"])
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("int"))
            .drop("_g", "_pid", "_rn", "_off"))
