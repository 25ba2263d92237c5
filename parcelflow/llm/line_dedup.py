"""Removing repeated and nearly repeated lines across documents.

Hashing every shingle of every line in column functions costs three times the
processor time of doing it in numpy, so lines are sketched there; everything
else is joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.batches import text_slices
from parcelflow.llm.components import connected_components
from parcelflow.workspace import cut_lineage, new_run_dir

SHINGLE_CHARS = 8
# Two lines with a similarity of 0.8 share no band in about 1.4 % of cases.
BANDS, ROWS = 6, 3
# Lines that one task compares with as many others.
BLOCK = 1000
# 64-bit words of the bitmaps that rule out most pairs before their shingles are compared.
WORDS = 32
# Text sketched at a time; small enough for its hashes to stay in a processor's cache.
_SKETCHED_BYTES = 256 << 10
# White space that doesn't make a line: a text with CRLF line ends has blank lines too.
_INK = r"[^\x20\x09-\x0D]"


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all lines' character shingles, line i's from ``ends[i]`` to ``ends[i + 1]``.

    A line shorter than a shingle has one, itself.
    """
    sizes = pc.utf8_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    padded = np.maximum(sizes, SHINGLE_CHARS)
    ends, own = np.append(0, np.cumsum(padded)), np.append(0, np.cumsum(sizes))
    codes = np.zeros(ends[-1], np.uint64)
    letters = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le"), np.uint32)
    codes[np.arange(len(letters)) + np.repeat(ends[:-1] - own[:-1], sizes)] = letters + np.uint64(1)
    found, width = _mixed(codes), 1
    while width < SHINGLE_CHARS:
        found = _mixed(found[:-width] * np.uint64(2 * width + 1) + found[width:])
        width *= 2
    inside = np.ones(len(codes), bool)
    inside[(ends[1:, None] - np.arange(1, SHINGLE_CHARS)).ravel()] = False
    return found[inside[:len(found)]], np.append(0, np.cumsum(padded - SHINGLE_CHARS + 1))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) of every line that is not blank, in documents with an id."""
    return (docs.where("doc_id is not null")
            .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(_INK)))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's place, the 128 bits that stand for its exact text, and its band keys.

    A signature value is the shingle hash nearest, by exclusive or, to a fixed point.
    """
    points = _mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
    for part in text_slices(batches, max_bytes=_SKETCHED_BYTES):
        split = pc.split_pattern(part.column("text"), "\n")
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        lines, row = split.flatten(), np.repeat(np.arange(len(part)), np.diff(offsets))
        number = np.arange(len(lines)) - offsets[row]
        full = np.flatnonzero(pc.match_substring_regex(lines, _INK).to_numpy(zero_copy_only=False))
        if not len(full):
            continue
        lines = lines.take(pa.array(full))
        hashes, ends = shingle_hashes(lines)
        nearest = [np.minimum.reduceat(hashes ^ p, ends[:-1]) for p in points]
        keys = np.stack([_mixed(sum(_mixed(m + np.uint64(r)) * np.uint64(2 * r + 1)
                                    for r, m in enumerate(nearest[b:b + ROWS], b)))
                         for b in range(0, BANDS * ROWS, ROWS)], axis=1)
        exact = np.frombuffer(b"".join(blake2b(x.encode(), digest_size=16).digest() for x in lines.to_pylist()),
                              np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(row[full])), pa.array(number[full], pa.int32()),
             pa.array(exact[:, 0]), pa.array(exact[:, 1]),
             pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()),
                                      pa.array(keys.view(np.int64).ravel()))],
            ["doc_id", "line_no", "h1", "h2", "bands"])


def sketch_lines(docs: DataFrame) -> DataFrame:
    """Every distinct line: its first place (doc_id, line_no), copies and band keys."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(
        _signed, f"doc_id {kind}, line_no int, h1 long, h2 long, bands array<long>")
    return (lines.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "line_no")).alias("at"),
                                          F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
            .select(F.monotonically_increasing_id().alias("id"), "at.doc_id", "at.line_no", "copies", "bands"))


def _shingles(line: Column) -> Column:
    """A line's character shingles; the whole line if it is shorter than one."""
    # A shingle can't start with the second half of a letter beyond the 16-bit range.
    found = F.regexp_extract_all(line, F.lit(
        f"(?s)(?=([^\\x{{DC00}}-\\x{{DFFF}}].{{{SHINGLE_CHARS - 1}}}))"), F.lit(1))
    return F.when(F.length(line) < SHINGLE_CHARS, F.array(line)).otherwise(found)


def _filed(lines: DataFrame) -> DataFrame:
    """``lines`` (id, label, keys, ...) once for each key that holds several labels, with its number n of lines."""
    filed = lines.withColumn("key", F.explode("keys")).drop("keys")
    sizes = (filed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("one"),
                                      F.max("label").alias("other"))
             .where("one < other").select("key", "n"))
    return cut_lineage(filed.join(sizes, "key"))


def _pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _distinct_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(line, hash) of every line's different shingles."""
    hashes, ends = shingle_hashes(lines)
    line = np.repeat(np.arange(len(lines)), np.diff(ends))
    order = np.lexsort((hashes, line))
    line, hashes = line[order], hashes[order]
    new = np.append(True, (np.diff(line) != 0) | (hashes[1:] != hashes[:-1]))
    return line[new], hashes[new]


def _bitmaps(texts: DataFrame) -> DataFrame:
    """``texts`` (id, text) with each line's number of different shingles and a bitmap of these."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=_SKETCHED_BYTES):
            line, hashes = _distinct_shingles(part.column("text"))
            marks = np.zeros((len(part), 64 * WORDS), bool)
            marks[line, (hashes % np.uint64(64 * WORDS)).astype(np.int64)] = True
            bits = np.packbits(marks, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("text"), pa.array(np.bincount(line, minlength=len(part))),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, bits.size + 1, WORDS), pa.int32()),
                                          pa.array(bits.ravel()))], ["id", "text", "size", "bits"])

    return texts.mapInArrow(run, "id long, text string, size long, bits array<long>")


def _close(min_similarity: float) -> Column:
    """Whether the bitmaps of two lines (size, bits and size2, bits2) let them be similar.

    A bit set in one bitmap alone stands for a shingle that the other line lacks.
    """
    differ = sum(F.bit_count(F.col("bits")[w].bitwiseXOR(F.col("bits2")[w])) for w in range(WORDS))
    # The small term keeps pairs that are exactly as similar as wanted.
    return (1 + min_similarity) * differ <= (1 - min_similarity) * (F.col("size") + F.col("size2")) + 1e-6


def _similar(one: Column, other: Column, min_similarity: float) -> Column:
    """Whether the shingle sets of two lines have at least the wanted Jaccard similarity."""
    # One structure in an array, so that each set is built once for both uses.
    sets = F.array(F.struct(_shingles(one).alias("a"), _shingles(other).alias("b")))
    return F.exists(sets, lambda s: F.size(F.array_intersect(s.a, s.b))
                    >= min_similarity * F.size(F.array_union(s.a, s.b)))


def _links_apart(lines: DataFrame, min_similarity: float) -> DataFrame:
    """All similar pairs (a, b) of ``lines`` (id, label, key, keys, n, text, size, bits) in one bucket
    that have different labels.

    A large bucket is cut into blocks, and every two blocks meet on their own, so
    no task grows with the bucket.  Lines are compared where they meet, after
    their bitmaps, and in the first bucket they share; so only links leave the join.
    """
    columns = ["id", "label", "keys", "text", "size", "bits"]
    blocks = F.ceil(F.col("n") / BLOCK)
    members = lines.withColumn("own", F.pmod(F.xxhash64("id"), blocks)).withColumn("last", blocks - 1)
    rows = members.select("key", *columns, F.col("own").alias("i"), F.explode(F.sequence("own", "last")).alias("j"))
    others = members.select("key", *[F.col(c).alias(f"{c}2") for c in columns],
                            F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("i"), F.col("own").alias("j"))
    once = (F.col("i") < F.col("j")) | (F.col("id") < F.col("id2"))
    first = F.array_min(F.array_intersect("keys", "keys2")) == F.col("key")
    return (rows.join(others, ["key", "i", "j"])
            .where((F.col("label") != F.col("label2")) & once & _close(min_similarity) & first
                   & _similar(F.col("text"), F.col("text2"), min_similarity))
            .select(*_pair("id", "id2")))


def _verified(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least the wanted Jaccard similarity."""
    both = pairs.join(texts.toDF("a", "line_a", "size", "bits"), "a").join(
        texts.toDF("b", "line_b", "size2", "bits2"), "b")
    return both.where(_close(min_similarity) & _similar(F.col("line_a"), F.col("line_b"), min_similarity)) \
        .select("a", "b")


def similar_lines(docs: DataFrame, sketches: DataFrame, min_similarity: float) -> DataFrame:
    """(id, component) of the distinct lines that are linked to another one.

    Lines that share a band are candidates.  First each is compared with the
    most frequent line of its buckets, the likely original of the others, which
    joins most copies at little cost.  Lines that still share a bucket with one
    they are not joined to are then compared with all of these, however many
    share the bucket.
    """
    members = _filed(sketches.select("id", "copies", F.col("bands").alias("keys"), F.col("id").alias("label")))
    heads = members.groupBy("key").agg(F.max(F.struct("copies", "id")).alias("head")).select(
        "key", F.col("head.id").alias("head"))
    pairs = members.join(heads, "key").where("id <> head").select(*_pair("id", "head")).distinct()
    near = sketches.join(members.select("id").distinct(), "id", "left_semi")
    texts = cut_lineage(_bitmaps(_lines(docs).join(near.select("id", "doc_id", "line_no"), ["doc_id", "line_no"])
                                 .select("id", F.col("line").alias("text"))))
    groups = connected_components(_verified(pairs, texts, min_similarity)).toDF("id", "component")
    labelled = near.join(groups, "id", "left").select(
        "id", F.coalesce("component", "id").alias("label"), F.col("bands").alias("keys"))
    apart = _filed(labelled).join(texts, "id").join(near.select("id", F.col("bands").alias("keys")), "id")
    links = _links_apart(apart, min_similarity)
    return connected_components(groups.toDF("a", "b").union(links)).toDF("id", "component")


def drop_repeated_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``docs`` (doc_id, text, ...) with one line kept of each group of similar lines.

    Lines are similar if the Jaccard similarity of their sets of 8-character
    shingles is at least ``min_similarity``; groups are the connected components
    of such links.  The line in the document with the smallest id stays, within
    a document the earliest.  Lines shorter than a shingle match only equal
    ones.  Blank lines stay, and a document without a repeated line stays as it
    is.  One that loses every line has an empty text; NULL stays NULL.  Rows
    with the same ``doc_id`` count as copies of one document, and rows without
    one stay as they are.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "lines")
    sketch_lines(docs).write.parquet(path)
    sketches = spark.read.parquet(path)
    groups = similar_lines(docs, sketches, min_similarity)
    place = F.struct("doc_id", "line_no")
    linked = cut_lineage(sketches.join(groups, "id").select("id", "component", place.alias("at")))
    heads = linked.groupBy("component").agg(F.min("at").alias("at"))
    gone = linked.join(heads, ["component", "at"], "left_anti").select("id")
    kept = (sketches.join(gone, "id", "left_anti").groupBy("doc_id")
            .agg(F.collect_set("line_no").alias("kept")))
    # The other columns travel in one, so that they may have any name.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    split = (docs.select("doc_id", "text", F.struct(F.lit(None).alias("none"), *others).alias("row"))
             .join(kept, "doc_id", "left").withColumn("lines", F.split("text", "\n")))
    blank = F.filter(F.transform("lines", lambda line, i: F.when(~line.rlike(_INK), i)), lambda i: i.isNotNull())
    stay = F.array_sort(F.concat(F.coalesce("kept", F.array().cast("array<int>")), blank))
    text = F.when(F.col("doc_id").isNull(), F.col("text")).when(
        F.col("text").isNotNull(), F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    own = {"doc_id": F.col("doc_id"), "text": text}
    return split.select(*[own[c].alias(c) if c in own else F.col("row")[c].alias(c) for c in docs.columns])
