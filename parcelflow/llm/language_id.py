"""Language identification by piece probabilities, summed over all segmentations of each word."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.llm.batches import coded, sums_between, text_slices
from parcelflow.llm.lattice import PieceIndex, by_length, letters
from parcelflow.workspace import cut_lineage

UNDETERMINED = "und"
# Labelled documents to learn from, in expectation; beyond it a random share is drawn.
TRAINING_DOCUMENTS = 8_000
_ROUNDS = 2
# Letters of a word scored at a time, so that probabilities stay within a double's range.
_LONGEST_WORD = 24
_FLOOR = 1e-9
_REMEMBERED = 300_000
# Text handled at a time; scores of all its words in all languages take some fifty times as much memory.
_READ_BYTES = 1 << 20


def vocabulary(model_file: str) -> list[str]:
    """The lower-case pieces of a SentencePiece model that consist of letters and word starts."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    return sorted({p for p in pieces if p == p.lower() and p.lstrip("▁").isalpha()})


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased runs of letters, each after a word-start mark, and each text's first word's place."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+", " ")
    cut = pc.replace_substring_regex(spaced, rf"(\pL[\pL\pM]{{{_LONGEST_WORD - 2}}})", r"\1 ")
    parts = pc.split_pattern(pc.utf8_trim(cut, " "), " ")
    words, ends = parts.flatten(), parts.offsets.to_numpy() - parts.offsets[0].as_py()
    full = pc.match_substring_regex(words, r"\pL")
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return pc.binary_join_element_wise("▁", words.filter(full), ""), before[ends]


@dataclass
class LanguageModel:
    """Piece probabilities by language; the last row stands for letters without a piece."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray

    def __post_init__(self):
        self._index = PieceIndex(self.pieces)

    def _lattice(self, words: list[str]):
        """(places, piece numbers, chances, forward sums) of groups of equal-length words."""
        for at, same in by_length(words, self._index.longest):
            found = self._index.matches(letters(same))
            found[..., 0] = np.where(found[..., 0] < 0, len(self.pieces), found[..., 0])
            ahead = np.zeros((len(same), found.shape[1] + 1, len(self.languages)))
            ahead[:, 0] = 1
            for i in range(1, ahead.shape[1]):
                for n in range(1, min(i, self._index.longest) + 1):
                    piece = found[:, i - 1, n - 1]
                    hit = np.flatnonzero(piece >= 0)
                    ahead[hit, i] += ahead[hit, i - n] * self.chances[piece[hit]]
            yield at, found, ahead

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Natural log probability of each word in each language, over all its segmentations."""
        scores = np.zeros((len(words), len(self.languages)))
        for at, _, ahead in self._lattice(words):
            scores[at] = np.log(ahead[:, -1])
        return scores

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, by language, if ``counts[word, language]`` words are split
        in every way in proportion to its probability."""
        used = np.zeros((len(self.pieces) + 1, len(self.languages)))
        for at, found, ahead in self._lattice(words):
            after = np.zeros_like(ahead)
            after[:, -1] = counts[at] / ahead[:, -1]
            for i in range(ahead.shape[1] - 1, 0, -1):
                for n in range(1, min(i, self._index.longest) + 1):
                    piece = found[:, i - 1, n - 1]
                    hit = np.flatnonzero(piece >= 0)
                    share = after[hit, i] * self.chances[piece[hit]]
                    after[hit, i - n] += share
                    np.add.at(used, piece[hit], share * ahead[hit, i - n])
        return used


def learn_languages(docs: DataFrame, model_file: str | None = None,
                    training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from the ``lang`` and whole ``text`` of labelled documents.

    If there are more than ``training_documents``, a random share of about that
    many is drawn.  Their words are counted by language, and expectation
    maximisation fits the piece probabilities in a few distributed rounds; only
    sums by piece reach the driver.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    share = min(1.0, training_documents / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=_READ_BYTES):
            words, ends = words_of(part.column("text"))
            langs = part.column("lang").take(pa.array(np.repeat(np.arange(len(part)), np.diff(ends))))
            table = pa.table({"lang": langs, "word": words}).group_by(["lang", "word"]).aggregate(
                [([], "count_all")]).select(["lang", "word", "count_all"])
            yield from table.rename_columns(["lang", "word", "n"]).combine_chunks().to_batches()

    words = cut_lineage(drawn.mapInArrow(count, "lang string, word string, n long")
                        .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    pieces = vocabulary(model_file)
    model = LanguageModel(languages, pieces, np.full((len(pieces) + 1, len(languages)), 1e-4))
    for _ in range(_ROUNDS if languages else 0):
        model = LanguageModel(languages, pieces, _refitted(words, model))
    return model


def _refitted(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """One round of expectation maximisation."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old, place = shared.value, {x: i for i, x in enumerate(shared.value.languages)}
        used = np.zeros_like(old.chances)
        for part in batches:
            codes, distinct = coded(part.column("word"))
            counts = np.zeros((len(distinct), len(place)))
            langs = [place[x] for x in part.column("lang").to_pylist()]
            np.add.at(counts, (codes, langs), part.column("n").to_numpy())
            used += old.expected_counts(distinct.to_pylist(), counts)
        piece, lang = np.nonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(piece), pa.array(lang), pa.array(used[piece, lang])], ["piece", "lang", "n"])

    sums = (words.mapInArrow(expect, "piece long, lang long, n double")
            .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas())
    used = np.zeros_like(model.chances)
    used[sums["piece"], sums["lang"]] = sums["n"]
    used += 0.1
    return np.maximum(used / used.sum(axis=0), _FLOOR)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """(``key``, lang_pred, score) for every row of ``docs`` (``key``, text), from the text alone.

    ``score`` is the language's share of probability, 0 to 1, if all are equally
    likely beforehand.  NULL texts and texts without a letter, and all texts if
    the model knows no language, are 'und' with score 0.  Ties go to the language
    first in the alphabet.  Repeated rows stay; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema[key]]).add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, scores, model = {}, np.zeros((0, len(shared.value.languages))), shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for part in text_slices(batches, max_bytes=_READ_BYTES):
            words, ends = words_of(part.column("text"))
            codes, distinct = coded(words)
            distinct = distinct.to_pylist()
            if len(known) + len(distinct) > _REMEMBERED:
                known, scores = {}, scores[:0]
            new = [w for w in distinct if w not in known]
            known.update(zip(new, range(len(known), len(known) + len(new))))
            scores = np.concatenate([scores, model.word_scores(new)])
            of_word = scores[np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))]
            total = sums_between(of_word[codes], ends)
            best = np.full(len(part), len(model.languages))
            share = np.zeros(len(part))
            if model.languages:
                best = np.where(np.diff(ends) > 0, total.argmax(axis=1), best)
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                share = np.where(np.diff(ends) > 0, 1 / odds.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [part.column(key), pa.array(names[best], pa.string()), pa.array(share)], schema.names)

    return docs.select(key, "text").mapInArrow(run, schema)


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose language can't be told.

    Learns from the labelled rows of ``docs`` and rejects documents without a
    letter and those whose best language has a lower share than ``min_score``.
    If no row is labelled, nothing can be told apart and all documents stay that
    have a letter.  Rows without a ``doc_id`` go.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}") & F.col("doc_id").isNotNull())
    # Each text takes its whole row along, so that no row has to be found again by a join.
    rows = docs.where("doc_id is not null").select(F.struct(*docs.columns).alias("row"), "text")
    found = identify_languages(rows, model, "row")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)).select("row.*")
