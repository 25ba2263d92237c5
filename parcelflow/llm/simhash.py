"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelflow.llm.batches import text_slices
from parcelflow.llm.components import connected_components
from parcelflow.workspace import cut_lineage

HALF = (1 << 32) - 1
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, repeats included.

    ASCII letters are lower-cased; words lie between ASCII white space.  A bit
    is set if it is set in over half of the shingles' XXH64 values (seed 42).  A
    text with fewer words is one shingle; one without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]][:max(1, len(words) - shingle_words + 1)]
    stops = [e - 1 for e in ends[min(shingle_words, len(words)) - 1:]]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        pieces = map(line.__getitem__, map(slice, starts[at:at + _BLOCK], stops[at:at + _BLOCK]))
        hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(42)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) for every row; ``fp`` is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = pc.cast(part.column("text"), pa.binary()).to_pylist()
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp long")


def similar_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints ``fp`` at most ``max_bits`` (0 to 3) apart.

    Fingerprints are filed under both 32-bit halves.  Two of them within the
    limit differ by at most one bit in the upper half, or else by at most
    ``max_bits - 2`` in the lower half.  So each one looks up the small ball of
    values around its upper half and around its lower half, and every match is
    verified on all 64 bits within the join.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    upper, lower = F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(HALF)

    def near(value, radius: int):
        flips = [F.lit(0), *[F.lit(1 << i) for i in range(32)]] if radius else [F.lit(0)]
        return F.array(*[value.bitwiseXOR(x.cast("long")) for x in flips])

    def filed(half: int, values) -> DataFrame:
        return prints.select("fp", F.lit(half).alias("half"), F.explode(values).alias("value"))

    table = filed(0, F.array(upper)).union(filed(1, F.array(lower))).withColumnRenamed("fp", "b")
    asked = filed(0, near(upper, min(max_bits, 1)))
    if max_bits >= 2:
        asked = asked.union(filed(1, near(lower, max_bits - 2)))
    asked = asked.withColumnRenamed("fp", "a")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (asked.join(table, (asked.half == table.half) & (asked.value == table.value)
                       & (F.col("a") < F.col("b")) & close)
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints are linked, directly or through others, share
    the smallest ``doc_id`` among them as component.  Equal fingerprints are
    one node, so groups of exact copies cost no more than one document.
    Texts that are NULL, empty or without words have fingerprint zero and are
    linked like any other.  Repeated rows stay; an empty table gives no rows.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    nodes = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(similar_fingerprints(nodes.select("fp"), max_bits))
    named = nodes.join(groups.withColumnRenamed("node", "fp"), "fp", "left") \
        .withColumn("component", F.coalesce("component", "fp"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(first, "component").select("fp", "component_id")
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
