"""Connected components of very many links, without gathering a component anywhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Union-find over ``links`` (a, b): one row (node, component) for each linked node.

    ``component`` is the smallest node of the component.  In each round every
    node joins its neighbour with the most links, in a random order where these
    are equal, and links are redrawn between the nodes that were joined.  Stars
    vanish at once and chains lose a constant share of their nodes a round, so
    the number of rounds is logarithmic.  Each round is checkpointed, so a lost
    executor costs no more than a round.  Links to itself, repeated links and
    links with a NULL end make no difference; no links give no rows.
    """
    edges = cut_lineage(links.select("a", "b").where("a <> b").distinct())
    steps = []
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a")).toDF("node", "next")
        order = ends.groupBy("next").agg(F.count(F.lit(1)).alias("n")).select(
            "next", F.struct(-F.col("n"), F.xxhash64("next", F.lit(len(steps))), "next").alias("place"))
        first = (ends.join(order, "next").groupBy("node").agg(F.min("place").alias("best"))
                 .join(order.toDF("node", "own"), "node"))
        step = cut_lineage(first.select(
            "node", F.when(F.col("best") < F.col("own"), F.col("best.next")).otherwise(F.col("node"))
            .alias("parent")))
        steps.append(step)
        edges = cut_lineage(
            edges.join(step.toDF("a", "pa"), "a").join(step.toDF("b", "pb"), "b")
            .where("pa <> pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct())
    if not steps:
        return edges.toDF("node", "component")

    def through(later: DataFrame, step: DataFrame) -> DataFrame:
        """Roots of the nodes of ``step``, given those of the rounds after it."""
        return (step.join(later.toDF("parent", "root"), "parent", "left")
                .select("node", F.coalesce("root", "parent").alias("root")))

    roots = cut_lineage(reduce(through, reversed(steps[:-1]), steps[-1].toDF("node", "root")))
    names = roots.groupBy("root").agg(F.min(F.least("node", "root")).alias("component"))
    return roots.join(names, "root").select("node", "component")
