"""Packing tokenized documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.llm.batches import UNIT_MARK, UnitEncoder, text_slices
from parcelflow.workspace import new_run_dir

END_OF_DOCUMENT = 0
_ENCODED_TOGETHER = 2_000
_BLANK, _FILLED = r"[\s\x{0b}\x{85}\p{Z}]", r"[^\s\x{0b}\x{85}\p{Z}]"


class BytePairTokenizer(UnitEncoder):
    """Byte-level BPE by ``tokenizers``, run once for each distinct unit of text.

    A unit is a word with the space before it.  The split pattern of byte-level
    BPE always starts a new piece at such a space, so the units' ids joined are
    the ids of the text.  That fails only around a space with white space on
    both sides; texts that hold one are encoded whole.  A full stop or comma after a
    letter also starts a piece, and so does what follows a single line break.
    """

    # The worker keeps these through all later tasks, also those of other jobs.
    remembered = 250_000

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._model = Tokenizer.from_file(path)

    def unit_ids(self, units: list[str]) -> list[bytes]:
        # The tokenizer's own record of a unit takes far more memory than its ids.
        return [array("I", x.ids).tobytes() for i in range(0, len(units), _ENCODED_TOGETHER)
                for x in self._model.encode_batch_fast(units[i:i + _ENCODED_TOGETHER], add_special_tokens=False)]

    def marked(self, texts: pa.Array) -> pa.Array:
        spaced = pc.replace_substring_regex(texts, r"(\pL)([.,])", rf"\1{UNIT_MARK}\2")
        spaced = pc.replace_substring_regex(spaced, rf"({_FILLED}\n)({_FILLED})", rf"\1{UNIT_MARK}\2")
        spaced = pc.replace_substring(spaced, " ", UNIT_MARK + " ")
        return pc.if_else(pc.match_substring_regex(texts, f"{_BLANK} {_BLANK}"), texts, spaced)


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> BytePairTokenizer:
    """The worker's tokenizer, which remembers words from one task to the next."""
    return BytePairTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int) -> DataFrame:
    """Documents (doc_id, text) as pieces of at most ``max_tokens`` tokens.

    Each document is its token ids and then id 0; NULL counts as empty text.
    Only longer ones are cut, and then every piece but the first is full.
    ``part`` and ``place`` number the pieces of one length within a task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, "
              "place long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part = _tokenizer(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(max_tokens + 1, np.int64)
        for rows in text_slices(batches):
            ids, ends = model.encode(pc.fill_null(rows.column("text"), ""))
            out = []
            for k, (a, b) in enumerate(zip(ends, ends[1:])):
                line = np.append(ids[a:b], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                cuts = [0, *range((len(line) - 1) % max_tokens + 1, len(line) + 1, max_tokens)]
                for piece, (i, j) in enumerate(zip(cuts, cuts[1:])):
                    out.append((k, piece, i, j - i, crc32(line[i:j]), part, seen[j - i]))
                    seen[j - i] += 1
            row, *rest = map(np.array, zip(*out))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)),
                 *(pa.array(x, t) for x, t in zip(rest, [pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                                                         pa.int32(), pa.int64()]))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to fill sequences of ``capacity`` tokens with ``counts[length]`` pieces of each length.

    Returns (number of sequences, [(length, pieces of it in each), ...]).

    First the dominance reduction: a piece and the longest one that fits beside
    it are fixed as a sequence whenever no other choice of companions can fill
    more of the space, because any packing can then be changed into one with
    that pair without using more sequences.  A piece that nothing fits beside
    is fixed alone.  What remains is packed by best fit, longest pieces first.
    Pieces of one length are handled together, so the work and the plan are
    bounded by the capacity, not by the number of documents.
    """
    left = {n: c for n, c in counts.items() if c}
    plan = []

    def fix(times: int, *lengths: int) -> None:
        for n in lengths:
            left[n] -= times
            if not left[n]:
                del left[n]
        same = len(lengths) == 2 and lengths[0] == lengths[1]
        plan.append((times, [(lengths[0], 2)] if same else [(n, 1) for n in lengths]))

    changed = True
    while changed:
        changed = False
        fills = _reachable_sums(left, capacity)
        for n in sorted(left, reverse=True):
            while n in left:
                space = capacity - n
                mate = max((m for m in left if m <= space and (m != n or left[n] > 1)), default=0)
                best = (fills & ((1 << (space + 1)) - 1)).bit_length() - 1
                if mate and best > mate:
                    break
                if not mate:
                    fix(left[n], n)
                else:
                    fix(left[n] // 2 if mate == n else min(left[n], left[mate]), n, mate)
                changed = True
    return plan + _best_fit(left, capacity)


def _reachable_sums(lengths, capacity: int) -> int:
    """Bit s is set if pieces of these lengths, in any number, can add up to s."""
    sums, mask = 1, (1 << (capacity + 1)) - 1
    for n in lengths:
        step = n
        while step <= capacity:
            sums |= (sums << step) & mask
            step *= 2
    return sums


def _best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best fit in order of decreasing length, on groups of sequences filled alike."""
    free: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for n in sorted(counts, reverse=True):
        todo = counts[n]
        while todo:
            space = min((s for s in free if s >= n), default=capacity)
            times, held = free[space].pop() if space in free else (todo, [])
            if space in free and not free[space]:
                del free[space]
            each = min(space // n, todo)
            full = min(times, todo // each)
            if full < times and held:
                free.setdefault(space, []).append((times - full, held))
            free.setdefault(space - n * each, []).append((full, [*held, (n, each)]))
            todo -= full * each
    return [group for groups in free.values() for group in groups]


def _slots(spark: SparkSession, plan: list[tuple[int, list[tuple[int, int]]]]) -> DataFrame:
    """For each length, which of its pieces (by number) go where."""
    rows, used, sequence = [], {}, 0
    for times, held in plan:
        offset = 0
        for n, each in held:
            first = used.get(n, 0)
            used[n] = first + times * each
            rows.append((n, first, used[n], each, sequence, offset))
            offset += n * each
        sequence += times
    return spark.createDataFrame(
        rows, "length long, first long, stop long, each long, sequence long, base long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = 2048) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``max_tokens`` tokens.

    One row per piece: doc_id, piece, start (tokens of its document before it),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id
    and offset (its place there, without gaps).  ``tokenizer`` is the file of a
    byte-level BPE; by default the one in the folder that TOKENIZER_DIR names.

    NULL and empty texts are one piece holding only the end mark.  Repeated rows
    are packed each; an empty table gives no rows.

    Only the number of pieces of each length, at most ``max_tokens`` figures,
    reaches the driver.  Pieces of one length are interchangeable, so each is
    numbered within its length and looks up its place in the plan by number.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_run_dir(spark, "pieces")
    token_pieces(docs, tokenizer, max_tokens).write.parquet(path)
    pieces = spark.read.parquet(path)
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    slots = F.broadcast(_slots(spark, plan_sequences(counts, max_tokens)))
    numbered = pieces.join(before, ["part", "length"]).withColumn("number", F.col("before") + F.col("place"))
    inside = (numbered.length == slots.length) & (F.col("number") >= F.col("first")) \
        & (F.col("number") < F.col("stop"))
    nth = F.col("number") - F.col("first")
    return numbered.join(slots, inside).select(
        "doc_id", "piece", "start", numbered.length, "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("base") + nth % F.col("each") * numbered.length).alias("offset"))
