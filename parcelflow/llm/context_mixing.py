"""Probability of texts by online mixing of bit predictors, and by corpus word counts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.batches import coded, split_words, sums_between, text_slices
from parcelflow.workspace import new_run_dir

# Stands for the end of a text among its words; no word holds white space.
END = "\n"
# The same among its bytes; UTF-8 has no such byte.
_END_BYTE = 0xFF
# Contexts: the word so far, that with the word before, and the last two, three and five bytes.
CONTEXTS = 5
# Slots of each context's table: at least one for this many bytes of training text, within these limits.
_BYTES_PER_SLOT, _FEWEST_SLOTS, _MOST_SLOTS = 1, 1 << 16, 1 << 22
_GATES = CONTEXTS + 1
_FIRST_WEIGHT, _STEP = 0.3, 0.01
# Log odds are kept in whole sixteenths.
_FINENESS = 16
# A longer text is read in pieces of this size side by side, each starting with the learnt weights.
PIECE_BYTES = 2048
_SIDE_BY_SIDE = 512
# One in so many training texts fits the weights, the others fill the tables.
_WEIGHING = 20
_COUNTING_BYTES, _BLOCK = 64 << 20, 1 << 14
# Text read at a time; its arrays take some hundred times as much memory.
_READ_BYTES = 2 << 20
# Text that shares one list of words; longer chunks repeat fewer words.
_CHUNK_BYTES = 16 << 20

_PRIME, _MIXER = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0)
_SIGNS = np.ascontiguousarray(_BITS.T).astype(np.float32) * 2 - 1
# Where in its group of 16 slots a bit is found, by the bits before it in its half of the byte.
_PLACES = np.array([[(1 << j % 4) | ((b >> 4 if j < 4 else b & 15) >> 4 - j % 4) for b in range(256)]
                    for j in range(8)], np.int32)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, in lower case and each with its end, and where each text's begin."""
    lowered = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    marked = pc.binary_join_element_wise(lowered, pa.scalar(b"", pa.large_binary()),
                                         pa.scalar(bytes([_END_BYTE]), pa.large_binary()))
    ends = np.frombuffer(marked.buffers()[1], np.int64)[marked.offset:marked.offset + len(marked) + 1]
    return np.frombuffer(marked.buffers()[2], np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def context_hashes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each byte a hash of each of its contexts, which never reach into the text before."""
    at, first = np.arange(len(data)), np.repeat(ends[:-1], np.diff(ends))
    blank = (data == 32) | (data >= 9) & (data <= 13)
    starts = (at == first) | np.append(False, blank[:-1])
    word = np.maximum.accumulate(np.where(starts, at, 0))
    pair = word[np.maximum(word - 1, first)]
    # A run's hash is the difference of two running sums, moved to the same power.
    power = np.cumprod(np.full(len(data), _PRIME, np.uint64))
    back = np.cumprod(np.full(len(data), pow(_PRIME, -1, 1 << 64), np.uint64))
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * power))
    found = np.empty((CONTEXTS, len(data)), np.uint32)

    def keep(k: int, value: np.ndarray) -> None:
        mixed = (value + np.uint64(k + 1)) * np.uint64(_PRIME)
        found[k] = (mixed ^ mixed >> np.uint64(29)) * _MIXER >> np.uint64(32)

    for k, begin in enumerate((word, pair)):
        keep(k, (sums[at] - sums[begin]) * back[begin])
    last = np.zeros(len(data), np.uint64)
    for n in range(1, 6):
        last = last << np.uint64(8) | np.where(at - n >= first, data[at - n], _END_BYTE).astype(np.uint64)
        if n in (2, 3, 5):
            keep({2: 2, 3: 3, 5: 4}[n], last)
    return found


def _slots(contexts: np.ndarray, data: np.ndarray, size: int) -> np.ndarray:
    """Slots of the eight bits (last axis but one) of each byte; those of half a byte lie together."""
    shift, group = np.uint32(33 - size.bit_length()), np.uint32(0xFFFFFFF0)
    half = (contexts + (data >> 4) + np.uint32(1)) * np.uint32(0x85EBCA6B)
    half = (half ^ half >> np.uint32(15)) * np.uint32(0x9E3779B1)
    places, found = _PLACES.take(data, axis=1), np.empty((*contexts.shape[:-1], 8, len(data)), np.int64)
    np.add((contexts >> shift & group).view(np.int32)[..., None, :], places[:4], out=found[..., :4, :])
    np.add((half >> shift & group).view(np.int32)[..., None, :], places[4:], out=found[..., 4:, :])
    return found


@dataclass
class BitMixer:
    """Log odds of the next bit by hashed context, mixed with weights that learn while a text is read.

    Each context looks up how often either bit followed it in training.  The
    log odds are added with weights from a set that a gate selects: how many
    of the contexts are known.  After every bit its weights move
    towards what would have predicted it better.
    """

    odds: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, odds: np.ndarray) -> BitMixer:
        return cls(odds, np.full((_GATES, CONTEXTS, 8), _FIRST_WEIGHT, np.float32))

    def read(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each text, and the mean of the weights after reading."""
        contexts, size = context_hashes(data, ends), len(self.odds) // CONTEXTS
        pieces = -(-np.diff(ends) // PIECE_BYTES)
        text = np.repeat(np.arange(len(pieces)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = ends[text] + nth * PIECE_BYTES
        length = np.minimum(ends[text + 1] - begin, PIECE_BYTES)
        order, chance, moved = np.argsort(-length, kind="stable"), np.zeros(len(text)), np.zeros(self.weights.shape)
        for i in range(0, len(order), _SIDE_BY_SIDE):
            some = order[i:i + _SIDE_BY_SIDE]
            chance[some], weights = self._read_pieces(data, contexts, begin[some], length[some], size)
            moved += np.einsum("gklb,l->gkb", weights, length[some].astype(np.float32))
        return np.bincount(text, chance, len(pieces)), moved / max(length.sum(), 1)

    def _read_pieces(self, data, contexts, begin, length, size) -> tuple[np.ndarray, np.ndarray]:
        """Read pieces, longest first, side by side: one byte of each at a time."""
        # Four weights, those of half a byte, are fetched and stored as one number of 16 bytes.
        own = np.repeat(self.weights.reshape(_GATES, CONTEXTS, 1, 8), len(begin), axis=2).view(np.complex128).ravel()
        chance, tables = np.zeros(len(begin)), (np.arange(CONTEXTS) * size)[:, None, None]
        cells = np.arange(CONTEXTS * len(begin) * 2).reshape(CONTEXTS, -1, 2)
        for step in range(int(length[0])):
            live = int(np.searchsorted(-length, -step, "left"))
            at = begin[:live] + step
            byte = data[at]
            slots = _slots(contexts.take(at, axis=1), byte, size)
            slots += tables
            found = self.odds.take(slots)
            mine = cells[:, :live] + np.count_nonzero(found[:, ::4], axis=0).T * cells.size
            odds = np.multiply(found.transpose(0, 2, 1), np.float32(1 / _FINENESS), order="C")
            weights, sign = own.take(mine).view(np.float32), _SIGNS.take(byte, axis=0)
            wrong = np.exp(-np.clip((weights * odds).sum(axis=0) * sign, -12, 12))
            chance[:live] -= np.log1p(wrong).sum(axis=1)
            odds *= np.float32(_STEP) * sign * wrong / (1 + wrong)
            weights += odds
            own[mine] = weights.view(np.complex128)
        return chance, own.view(np.float32).reshape(_GATES, CONTEXTS, -1, 8)


def count_bits(data: np.ndarray, ends: np.ndarray, seen: np.ndarray) -> None:
    """Add to ``seen`` how often each slot of each context (one row each) saw a 0 and a 1."""
    contexts, size = context_hashes(data, ends), seen.shape[1] // 2
    for k in range(CONTEXTS):
        # Equal pairs of context and byte are counted once, and in the order of their slots.
        pairs = np.sort(contexts[k].astype(np.uint64) << np.uint64(8) | data)
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        times, pairs = np.diff(first, append=len(pairs)), pairs[first]
        for i in range(0, len(pairs), 1 << 20):
            some = pairs[i:i + (1 << 20)]
            byte = (some & np.uint64(255)).astype(np.uint8)
            slots = 2 * _slots((some >> np.uint64(8)).astype(np.uint32), byte, size) + _BITS.take(byte, axis=1)
            found = np.bincount(slots.ravel(), np.tile(times[i:i + (1 << 20)], 8), 2 * size)
            np.add(seen[k], found, out=seen[k], casting="unsafe")


def log_odds(seen: np.ndarray) -> np.ndarray:
    """Log odds of a 1, in sixteenths, from counts of 0 and 1 in turn; 0 where nothing was seen."""
    odds = np.log((seen[1::2] + 0.4) / (seen[::2] + 0.4))
    return np.clip(np.rint(odds * _FINENESS), -127, 127).astype(np.int8)


def _gathered(texts: DataFrame, size: int, each: int) -> DataFrame:
    """``texts`` of ``size`` bytes in no more partitions than keep all cores busy with ``each`` bytes."""
    return texts.coalesce(max(3 * texts.sparkSession.sparkContext.defaultParallelism, size // each))


def learn_mixer(texts: DataFrame) -> BitMixer:
    """Fit tables and weights on all rows of ``texts`` (text).

    Tasks count bits by slot, and blocks of these counts are added up as they
    arrive.  The tables grow with the text up to a fixed size, and only they
    reach the driver.  Weights are learnt on texts that the tables have not
    seen, so that they suit new ones.
    """
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    size = min(max(1 << (total // _BYTES_PER_SLOT).bit_length(), _FEWEST_SLOTS), _MOST_SLOTS)
    weighing = F.pmod(F.xxhash64("text"), F.lit(_WEIGHING)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((CONTEXTS, 2 * size), np.uint32)
        for part in text_slices(batches, max_bytes=_READ_BYTES):
            count_bits(*text_bytes(part.column("text")), seen)
        blocks = seen.reshape(-1, _BLOCK)
        full = np.flatnonzero(blocks.any(axis=1))
        for some in np.array_split(full, len(full) // 256 + 1):
            # The upper bytes of counts are nearly all 0 and take no room if they lie together.
            packed = [pa.compress(blocks[i].view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)
                      for i in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int64()), pa.array(packed, pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for part in batches:
            for block, packed in zip(part.column("block").to_pylist(), part.column("counts").to_pylist()):
                lanes = np.frombuffer(pa.decompress(packed, _BLOCK * 4, "zstd"), np.uint8).reshape(4, -1)
                counts = np.ascontiguousarray(lanes.T).view(np.uint32).ravel()
                sums[block] = sums.get(block, 0) + counts.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([log_odds(x).tobytes() for x in sums.values()], pa.binary())],
            ["block", "odds"])

    counted = _gathered(texts.where(~weighing | F.col("text").isNull()), total, _COUNTING_BYTES).mapInArrow(
        count, "block long, counts binary")
    odds = np.zeros((2 * CONTEXTS * size // _BLOCK, _BLOCK // 2), np.int8)
    for row in counted.repartition("block").mapInArrow(add, "block long, odds binary").collect():
        odds[row.block] = np.frombuffer(row.odds, np.int8)
    start = BitMixer.untrained(odds.ravel())
    shared = texts.sparkSession.sparkContext.broadcast(start)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, read = BitMixer(shared.value.odds, shared.value.weights), 0
        for part in text_slices(batches, max_bytes=_READ_BYTES):
            data, ends = text_bytes(part.column("text"))
            mixer.weights = mixer.read(data, ends)[1].astype(np.float32)
            read += len(data)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(mixer.weights.size)), pa.array(mixer.weights.ravel().astype(float) * read),
             pa.array(np.full(mixer.weights.size, float(read)))], ["place", "weight", "n"])

    found = (_gathered(texts.where(weighing), total // _WEIGHING, _CHUNK_BYTES)
             .mapInArrow(weigh, "place long, weight double, n double").groupBy("place")
             .agg(F.sum("weight").alias("weight"), F.sum("n").alias("n")).where("n > 0").orderBy("place").toPandas())
    if len(found):
        start.weights = (found["weight"] / found["n"]).to_numpy(np.float32).reshape(start.weights.shape)
    return start


def _chunked(docs: DataFrame, mixer: BitMixer) -> DataFrame:
    """Texts in chunks: each chunk's distinct words with their training count, and its texts with
    their score and as numbers of these words."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"chunk long, code int, word string, n long, doc_id {kind}, codes array<int>, score double"
    shared = docs.sparkSession.sparkContext.broadcast(mixer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in schema.split(", ")]
        for number, part in enumerate(text_slices(batches, max_bytes=_CHUNK_BYTES)):
            chunk = (TaskContext.get().partitionId() << 32) + number
            scores = [shared.value.read(*text_bytes(some.column("text")))[0]
                      for some in text_slices(iter([part]), max_bytes=_READ_BYTES)]
            texts = pc.binary_join_element_wise(pc.fill_null(part.column("text"), ""), "", " ")
            words, ends = split_words(pc.ascii_lower(texts))
            codes, distinct = coded(words)
            # Every text ends in the mark, whose number follows those of the words.
            codes = np.insert(codes, ends[1:], len(distinct)).astype(np.int32)
            ends = ends + np.arange(len(ends))
            learnt = np.repeat(part.column("training").to_numpy(zero_copy_only=False), np.diff(ends))
            size = len(distinct) + 1
            counts = np.bincount(codes[learnt], minlength=size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, chunk)), pa.array(np.arange(size, dtype=np.int32)),
                 pa.concat_arrays([distinct, pa.array([END])]), pa.array(counts),
                 pa.nulls(size, part.schema.field("doc_id").type), pa.nulls(size, pa.list_(pa.int32())),
                 pa.nulls(size, pa.float64())], names)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), chunk)), pa.nulls(len(part), pa.int32()),
                 pa.nulls(len(part), pa.string()), pa.nulls(len(part), pa.int64()), part.column("doc_id"), lists,
                 pa.array(np.concatenate(scores) / math.log(10))], names)

    return docs.mapInArrow(run, schema)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """log10 probability of every row of ``docs`` (doc_id, text), learnt from the ``training`` rows.

    ``score`` is that of the text's bytes, with A-Z in lower case, and of its end,
    by a ``BitMixer``.  ``base_score`` is that of its tokens by add-one word
    frequencies; tokens are the words between ASCII white space and the end.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score and score.  NULL and empty texts have only an end.  Repeated
    rows are scored each; without training rows every bit is even.
    """
    spark = docs.sparkSession
    frame = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    mixer = learn_mixer(frame.where("training").select("text"))
    size = frame.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    path, looked_up_path = new_run_dir(spark, "texts"), new_run_dir(spark, "words")
    _chunked(_gathered(frame, size, _CHUNK_BYTES), mixer).write.parquet(path)
    chunks = spark.read.parquet(path)
    words = chunks.where("word is not null").select("chunk", "code", "word", "n")
    # A word comes once in each chunk that holds it, so one shuffle both counts and looks up all words.
    same = Window.partitionBy("word")
    (words.select("chunk", "code", F.sum("n").over(same).alias("c"), F.min("chunk").over(same).alias("first"))
     .where("c > 0").select("chunk", "code", "c", F.expr("if(chunk = first, c, null)").alias("once"))
     .write.parquet(looked_up_path))
    looked_up = spark.read.parquet(looked_up_path)
    total, distinct = looked_up.agg(F.coalesce(F.sum("once"), F.lit(0)), F.count("once")).first()
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(texts: pa.Table, table: pa.Table) -> pa.Table:
        lists = texts["codes"].combine_chunks()
        codes, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        c = np.zeros(int(codes.max(initial=0)) + 1, np.int64)
        c[table["code"].to_numpy()] = table["c"].to_numpy()
        base = np.log10(c + 1) - math.log10(total + 1 * (distinct + 1))
        return pa.table([
            texts["doc_id"], np.diff(ends).astype(np.int64), sums_between((c > 0)[codes].astype(np.int64), ends),
            np.full(len(texts), total), sums_between(base[codes], ends), texts["score"]], names)

    texts = spark.read.parquet(path).where("codes is not null").select("chunk", "doc_id", "codes", "score")
    return texts.groupBy("chunk").cogroup(looked_up.select("chunk", "code", "c").groupBy("chunk")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
