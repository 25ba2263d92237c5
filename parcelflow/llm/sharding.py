"""Dealing a table out to shards of nearly equal size without parting rows that belong together."""

from __future__ import annotations

import json
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.numbering import number_rows, stored

# Groups are ordered by hash, and neighbours in that order form this many blocks, which are
# what the partition is planned with.  A block is a tiny part of a shard unless one group fills it.
BLOCKS = 1 << 16


def contiguous_shards(sizes: list[int], shards: int) -> list[int]:
    """The shard of each of ``sizes``, in order, so that the largest shard is as small as can be.

    The smallest capacity that works is found by binary search: filling one
    shard after the other up to it must use no more than ``shards``.  The first
    shard is then cut there, and the same is done with what remains, so that
    the later shards don't end up emptier than needed.
    """
    ends, out, start, capacity = [0, *accumulate(sizes)], [], 0, sum(sizes)

    def fill(at: int, room: int) -> int:
        return bisect_right(ends, ends[at] + room, at) - 1

    def enough(room: int, left: int) -> bool:
        at = start
        for _ in range(left):
            at = fill(at, room)
        return at == len(sizes)

    for shard in range(shards):
        low = -(-(ends[-1] - ends[start]) // (shards - shard))
        while low < capacity:
            middle = (low + capacity) // 2
            if enough(middle, shards - shard):
                capacity = middle
            else:
                low = middle + 1
        stop = fill(start, capacity)
        out += [shard] * (stop - start)
        start = stop
    return out


def plan_shards(sizes: list[int], shards: int) -> list[int]:
    """The shard of each block.

    A block larger than an equal share of what the others leave comes first in
    the order and gets a shard of its own; the rest keep their order.
    """
    rest, single = sum(sizes), []
    for block in sorted(range(len(sizes)), key=lambda b: -sizes[b]):
        if sizes[block] * (shards - len(single)) <= rest:
            break
        single.append(block)
        rest -= sizes[block]
    out = [0] * len(sizes)
    for shard, block in enumerate(single):
        out[block] = shard
    alone = set(single)
    others = [b for b in range(len(sizes)) if b not in alone]
    if len(single) < shards:
        for block, shard in zip(others, contiguous_shards([sizes[b] for b in others], shards - len(single))):
            out[block] = len(single) + shard
    return out


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Deal ``docs`` (doc_id, text) out to ``shards`` of nearly equal bytes; equal texts stay together.

    Returns doc_id, size (UTF-8 bytes of the text plus ``overhead``), text_crc32,
    shard and slot (the row's place in its shard, without gaps).  NULL counts as
    empty text.  Repeated rows each get a slot, other columns are ignored and an
    empty table gives no rows.  Fewer different texts than shards leave shards empty.

    A group of copies larger than an equal share fills a shard of its own, over
    as many tasks as its rows need.  Only ``BLOCKS`` sizes reach the driver,
    however many documents there are.
    """
    text = F.coalesce("text", F.lit(""))
    group = F.xxhash64(text)
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), group.alias("text_group"),
        F.pmod(group, F.lit(BLOCKS)).cast("int").alias("block")), "shard-sizes")
    sizes = [0] * BLOCKS
    for r in rows.groupBy("block").agg(F.sum("size").alias("size")).collect():
        sizes[r.block] = r.size
    plan = F.from_json(F.lit(json.dumps(plan_shards(sizes, shards))), "array<int>")
    blocks = docs.sparkSession.range(1).select(F.posexplode(plan).alias("block", "shard"))
    placed = rows.join(F.broadcast(blocks), "block").drop("block")
    return number_rows(placed, "shard", ["text_group", "doc_id"]).select(
        "doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot"))
