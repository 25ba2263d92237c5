"""SentencePiece encoding by the most probable segmentation, and decoding."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.batches import UNIT_MARK, UnitEncoder, coded, text_slices
from parcelflow.llm.lattice import PieceIndex, by_length, letters
from parcelflow.workspace import cut_lineage

SPACE = "▁"
# What a letter without a piece scores below the worst piece.
_UNKNOWN_PENALTY = 10.0
_ROUNDS = 2


class PieceEncoder(UnitEncoder):
    """The segmentation with the highest sum of ``scores`` (one for each id), as ids of a SentencePiece model.

    Spaces become ``▁`` and one is put before the text.  No piece reaches from a
    letter over a ``▁`` after it, so words with the spaces before them are
    encoded alone, those of equal length together.  Ties go to the longer last
    piece.  A letter without a piece becomes the ids of its UTF-8 bytes.
    """

    def __init__(self, model_file: str, scores: np.ndarray):
        super().__init__()
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        self._numbers = np.array(plain)
        self._index = PieceIndex([names[i] for i in plain])
        self._scores = scores[plain]
        self._worst = self._scores.min() - _UNKNOWN_PENALTY
        self._bytes = {int(names[i][3:-1], 16): i for i in ids if model.is_byte(i)}
        written = [bytes([int(n[3:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else n.encode()
                   for i, n in zip(ids, names)]
        self._written = pa.array(written, pa.binary())

    def prepared(self, texts: pa.Array) -> pa.Array:
        spaced = pc.binary_join_element_wise(SPACE, pc.replace_substring(texts, " ", SPACE), "")
        return pc.if_else(pc.equal(texts, ""), texts, spaced)

    def marked(self, texts: pa.Array) -> pa.Array:
        every = pc.replace_substring(texts, SPACE, UNIT_MARK + SPACE)
        return pc.ascii_ltrim(pc.replace_substring(every, SPACE + UNIT_MARK, SPACE), UNIT_MARK)

    def unit_ids(self, units: list[str]) -> list[bytes]:
        out = [b""] * len(units)
        for at, ids, sizes in self._paths(units):
            joined, ends = ids.tobytes(), np.cumsum(4 * sizes).tolist()
            for k, start, end in zip(at.tolist(), [0, *ends], ends):
                out[k] = joined[start:end]
        return out

    def piece_counts(self, units: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each id is used if unit i comes ``counts[i]`` times."""
        used = np.zeros(len(self._written), np.int64)
        for at, ids, sizes in self._paths(units):
            np.add.at(used, ids, np.repeat(counts[at], sizes))
        return used

    def _paths(self, units: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(places, ids in a row, number of ids of each) of groups of equal-length units."""
        for at, same in by_length(units, self._index.longest):
            found = self._index.matches(letters(same))
            words, size = found.shape[:2]
            scores = np.where(found >= 0, self._scores[found], -np.inf)
            scores[..., 0] = np.where(found[..., 0] >= 0, scores[..., 0], self._worst)
            best = np.full((words, size + 1), -np.inf)
            best[:, 0] = 0
            back = np.zeros((words, size + 1), np.int64)
            for end in range(1, size + 1):
                longest = min(end, self._index.longest)
                # Longest piece first, so that it wins ties.
                sums = (best[:, end - longest:end] + scores[:, end - 1, longest - 1::-1])
                pick = sums.argmax(axis=1)
                best[:, end] = sums[np.arange(words), pick]
                back[:, end] = longest - pick
            yield at, *self._trace(same, found, back)

    def _trace(self, same: list[str], found: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the backpointers of all words together, from the end."""
        used, chosen = np.zeros(found.shape[:2], bool), np.zeros(found.shape[:2], np.int64)
        where, row = np.full(len(same), back.shape[1] - 1), np.arange(len(same))
        while len(row):
            size = back[row, where]
            used[row, where - 1] = True
            chosen[row, where - 1] = found[row, where - 1, size - 1]
            where = where - size
            row, where = row[where > 0], where[where > 0]
        row, last = np.nonzero(used)
        piece = chosen[row, last]
        unknown, length = piece < 0, np.ones(len(piece), np.int64)
        spelt = [same[r][i].encode("utf-8", "surrogatepass") for r, i in zip(row[unknown], last[unknown])]
        length[unknown] = [len(letter) for letter in spelt]
        ids = np.repeat(self._numbers[piece], length).astype(np.uint32)
        ids[np.repeat(unknown, length)] = [self._bytes[b] for letter in spelt for b in letter]
        return ids, np.bincount(np.repeat(row, length), minlength=len(same))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Texts of ids in a row, text i from ``ends[i]`` to ``ends[i + 1]``."""
        pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self._written.take(pa.array(ids)))
        joined = pc.cast(pc.binary_join(pieces, b""), pa.string())
        return pc.utf8_slice_codeunits(pc.replace_substring(joined, SPACE, " "), 1)


@lru_cache(maxsize=1)
def _encoder(model_file: str, scores: bytes) -> PieceEncoder:
    """The worker's encoder, which remembers words from one task to the next."""
    return PieceEncoder(model_file, np.frombuffer(scores))


def learn_piece_scores(docs: DataFrame, model_file: str) -> np.ndarray:
    """Log probability of each piece of a SentencePiece model, by id, learnt from all of ``docs`` (text).

    The texts' distinct words are counted once.  They are first split into as few
    pieces as possible; then pieces are counted and words split again by the
    probabilities that follow.  Only sums by piece reach the driver.
    """
    import sentencepiece
    size = sentencepiece.SentencePieceProcessor(model_file=model_file).get_piece_size()
    scores = np.full(size, -1.0)

    def count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file, np.full(size, -1.0).tobytes())
        for part in text_slices(batches):
            codes, distinct = coded(encoder.split(pc.fill_null(part.column("text"), "")).flatten())
            yield pa.RecordBatch.from_arrays([distinct, pa.array(np.bincount(codes, minlength=len(distinct)))],
                                             ["unit", "n"])

    units = cut_lineage(docs.select("text").mapInArrow(count_units, "unit string, n long")
                        .groupBy("unit").agg(F.sum("n").alias("n")))
    for _ in range(_ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(scores.tobytes())

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder, used = _encoder(model_file, shared.value), np.zeros(size, np.int64)
            for part in batches:
                used += encoder.piece_counts(part.column("unit").to_pylist(), part.column("n").to_numpy())
            found = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(used[found])], ["id", "n"])

        sums = units.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
        used = np.full(size, 0.1)
        used[sums["id"].to_numpy(np.int64)] += sums["n"].to_numpy(float)
        scores = np.log(used / used.sum())
    return scores


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, ids, restored) for every row of ``docs`` (doc_id, text), over the whole text.

    The ids are those of the most probable segmentation, by piece probabilities
    learnt from ``docs``.  They are not the ids that the merges of a BPE model give.

    ``restored`` says whether decoding the ids gives back the text; only a text
    that itself holds ``▁`` does not.  NULL counts as empty, and an empty text has
    no ids.  Repeated rows stay; an empty table gives no rows.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = docs.sparkSession.sparkContext.broadcast(learn_piece_scores(docs, model_file).tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _encoder(model_file, scores.value)
        for part in text_slices(batches):
            texts = pc.fill_null(part.column("text"), "")
            ids, ends = model.encode(texts)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), lists, pc.equal(model.decode(ids, ends), texts)],
                ["doc_id", "ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, restored boolean")
