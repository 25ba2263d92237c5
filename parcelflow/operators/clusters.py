"""Property identity clusters: connected components of address records.

Records are linked when they share a non-blank property identifier and unit,
or share a full address.  Rather than emitting every pair inside a link group
(quadratic in the group size), each node is attached to its link groups and
labels are propagated node -> group -> node as minimum node keys until no
label changes.  Every round is two joins and two partial aggregates; lineage
is cut with a reliable checkpoint each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.workspace import cut_lineage

NODE_COLUMNS = ["property_id", "unit_number", "street_number", "street_name", "suburb",
                "postcode"]


def cluster_nodes(staged: DataFrame) -> DataFrame:
    """Distinct address tuples with their node key (values joined by '|', NULL as '')."""
    nodes = staged.select(*NODE_COLUMNS).distinct()
    return nodes.withColumn("node_key", F.concat_ws(
        "|", *[F.coalesce(F.col(c), F.lit("")) for c in NODE_COLUMNS]))


def _memberships(nodes: DataFrame) -> DataFrame:
    """(node_key, group_key) for both kinds of link; NULL-safe text encodings."""
    def enc(cols):
        return F.to_json(F.struct(*[F.col(c) for c in cols]))

    by_id = nodes.where(F.col("property_id").isNotNull() & (F.col("property_id") != "")) \
        .select("node_key", F.concat(F.lit("P"), enc(["property_id", "unit_number"]))
                .alias("group_key"))
    addr_cols = ["street_number", "street_name", "suburb", "postcode"]
    full = F.lit(True)
    for c in addr_cols:
        full = full & F.col(c).isNotNull()
    by_addr = nodes.where(full).select(
        "node_key", F.concat(F.lit("A"), enc(["unit_number"] + addr_cols)).alias("group_key"))
    return by_id.unionByName(by_addr)


def connected_labels(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Minimum node key of each node's component (node_key, label).

    Each round takes, for every node, the smallest label among the groups it
    belongs to, then shortcuts: a node adopts the label of its label (its
    label is itself a node of the same component).  Shortcutting halves long
    chains, so the number of rounds grows with the logarithm of a component's
    diameter rather than with the diameter.  Labels only decrease; the loop
    ends when a round lowers none (no round limit: the result is exact).
    """
    members = cut_lineage(members)
    labels = cut_lineage(nodes.select("node_key", F.col("node_key").alias("label")))
    while True:
        group_min = (members.join(labels, "node_key")
                     .groupBy("group_key").agg(F.min("label").alias("glabel")))
        via = (members.join(group_min, "group_key")
               .groupBy("node_key").agg(F.min("glabel").alias("vlabel")))
        hop = labels.join(via, "node_key", "left").select(
            "node_key", F.col("label").alias("old"),
            F.least("label", F.coalesce("vlabel", "label")).alias("label"))
        jump = hop.select(F.col("node_key").alias("label"), F.col("label").alias("jlabel"))
        nxt = cut_lineage(hop.join(jump, "label", "left").select(
            "node_key", F.least("label", F.coalesce("jlabel", "label")).alias("label"), "old"))
        labels = nxt.select("node_key", "label")
        if nxt.where(F.col("label") < F.col("old")).limit(1).count() == 0:
            return labels


def property_identity_clusters(staged: DataFrame) -> DataFrame:
    """One row per address node with its cluster id (smallest node key) and size."""
    nodes = cluster_nodes(staged)
    labels = connected_labels(_memberships(nodes), nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (nodes.join(labels, "node_key").join(sizes, "label")
            .select(*NODE_COLUMNS, "node_key", F.col("label").alias("cluster_id"),
                    "cluster_size"))
