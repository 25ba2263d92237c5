"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators.joins import lookup_join
from parcelflow.workspace import new_run_dir

# monotonically_increasing_id holds the partition above this many bits.
_ROW_BITS = 33


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once to the shared folder and read back, so later steps don't repeat their work."""
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 within each ``group`` by ``order``, and ``group_rows``, the group's size.

    ``group`` must not be NULL; NULLs in ``order`` come first.  ``rows`` should be
    a stored table, as dealing it out by range reads it twice.  A large group
    lies in order over several partitions, and each of these only needs to know
    how many of the group's rows lie before it.
    """
    dealt = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("_row", F.monotonically_increasing_id())
                   .withColumn("_part", F.shiftright("_row", _ROW_BITS)), "numbered")
    spans = dealt.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(group, "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                         F.sum("_n").over(whole).alias("group_rows"))
    return (lookup_join(dealt, spans, [group, "_part"], "inner")
            .withColumn("place", F.col("_before") + F.col("_row") - F.col("_first"))
            .select(*rows.columns, "place", "group_rows"))
