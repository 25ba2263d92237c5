"""A manifest that proves each row of a dataset: hash trees over groups of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.numbering import number_rows, stored

# Stands for the node itself in the text that its parent is the hash of.
_SELF = "*"
# While paths are handed down, a step is one byte for the sibling's side and its 32-byte digest.
_STEP_BYTES = 33


def field_text(column: Column) -> Column:
    """A value that can't be confused with its neighbours: '-' for NULL, else its bytes, ':' and itself."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row's fields."""
    return F.sha2(F.concat(*map(field_text, columns)), 256)


def climb(path: Column, digest: Column) -> Column:
    """The root that ``digest`` leads to along ``path``."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.replace(step, F.lit(_SELF), node), 256))


def path_digest(path: Column) -> Column:
    """The SHA-256 of all siblings on ``path``, from the leaf up."""
    return F.sha2(F.replace(F.array_join(path, ""), F.lit(_SELF), F.lit("")), 256)


def _packed_step() -> Column:
    side = F.when(F.col("sibling").isNull(), "-").when(F.col("place") % 2 == 1, "<").otherwise(">")
    return F.concat(side.cast("binary"), F.unhex(F.coalesce("sibling", F.lit("00" * 32))))


def _steps(packed: Column) -> Column:
    """For every level the text that the parent is the hash of, with the node itself left open."""
    def step(_, i: Column) -> Column:
        side = F.substring(packed, i * _STEP_BYTES + 1, F.lit(1)).cast("string")
        sibling = F.lower(F.hex(F.substring(packed, i * _STEP_BYTES + 2, F.lit(_STEP_BYTES - 1))))
        return (F.when(side == "<", F.concat(sibling, F.lit(_SELF)))
                .when(side == ">", F.concat(F.lit(_SELF), sibling)).otherwise(_SELF))

    count = (F.octet_length(packed) / _STEP_BYTES).cast("int")
    return F.transform(F.array_repeat(F.lit(0), count), step)


def _parents(level: DataFrame) -> DataFrame:
    """The nodes above ``level``: every node with slot zero among its siblings makes one."""
    return level.where("place % 2 = 0").select(
        "tree", F.shiftright("place", 1).alias("place"), F.shiftright(F.col("nodes") + 1, 1).alias("nodes"),
        F.sha2(F.concat("digest", F.coalesce("sibling", F.lit(""))), 256).alias("digest"))


def build_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash trees over ``leaves`` (tree, place from 0, nodes: leaves of the tree, digest).

    Returns the roots (tree, digest), and for each leaf (tree, place) the packed
    steps of the path to its root.

    Each level finds siblings by one join with itself, on the place with its last
    bit flipped; a last node without a sibling is hashed alone.  Levels halve, so
    all of them cost about twice the first one.  Each is stored, so a lost
    executor costs no more than a level.  Paths are then handed down the same way.
    """
    levels, tops, nodes = [], [], leaves.select("tree", "place", "nodes", "digest")
    left = nodes.agg(F.max("nodes")).first()[0] or 1
    while left > 1:
        tops.append(nodes.where("nodes = 1"))
        open_nodes = nodes.where("nodes > 1")
        sibling = open_nodes.select("tree", F.col("place").bitwiseXOR(F.lit(1)).alias("place"),
                                    F.col("digest").alias("sibling"))
        levels.append(stored(open_nodes.join(sibling, ["tree", "place"], "left"), "tree-level"))
        nodes, left = _parents(levels[-1]), (left + 1) // 2
    tops.append(nodes.where("nodes = 1"))

    def ended(top: DataFrame) -> DataFrame:
        return top.select("tree", "place", F.lit("").cast("binary").alias("path"))

    paths = ended(tops[-1])
    for level, top in zip(reversed(levels), reversed(tops[:-1])):
        above = paths.select("tree", F.col("place").alias("parent"), F.col("path").alias("rest"))
        below = level.withColumn("parent", F.shiftright("place", 1)).join(above, ["tree", "parent"]).select(
            "tree", "place", F.concat(_packed_step(), "rest").alias("path"))
        paths = below.union(ended(top))
    return reduce(DataFrame.union, tops).select("tree", "digest"), paths


def dataset_manifest(rows: DataFrame) -> DataFrame:
    """Prove each of ``rows`` (key, part, leaf, and claim: the leaf as someone received it).

    The leaves of each part, by key, form a tree, and the parts' roots, by part,
    another one above them.  Returns key, leaf, claim, subroot, root and path
    (the steps from the leaf to the root, for ``climb`` and ``path_digest``).

    NULL keys and parts come first and count like any other; rows with equal keys
    are ordered by leaf, so the order of the input makes no difference.  Other
    columns are ignored.  An empty table gives no rows.
    """
    rows = stored(rows.select("key", field_text(F.col("part")).alias("tree"), "leaf", "claim"), "leaves")
    leaves = stored(number_rows(rows, "tree", ["key", "leaf"]), "placed-leaves")
    subroots, paths = build_trees(leaves.select(
        "tree", "place", F.col("group_rows").alias("nodes"), F.col("leaf").alias("digest")))
    # The part's own value orders the parts, without the length in front of it.
    part = F.when(F.col("tree") != "-", F.expr("substring(tree, instr(tree, ':') + 1)"))
    subroots = stored(subroots.select(F.lit("").alias("all"), part.alias("part"), F.col("tree").alias("name"),
                                      F.col("digest").alias("subroot")), "subroots")
    parts = stored(number_rows(subroots, "all", ["part"]), "placed-subroots")
    root, upper = build_trees(parts.select(F.col("all").alias("tree"), "place",
                                           F.col("group_rows").alias("nodes"), F.col("subroot").alias("digest")))
    upper = (parts.join(upper.select("place", F.col("path").alias("upper")), "place")
             .join(root.select(F.col("tree").alias("all"), F.col("digest").alias("root")), "all")
             .select(F.col("name").alias("tree"), "subroot", "root", "upper"))
    return (leaves.join(paths, ["tree", "place"]).join(upper, "tree")
            .select("key", "leaf", "claim", "subroot", "root", F.concat("path", "upper").alias("path"))
            .withColumn("path", _steps(F.col("path"))))
