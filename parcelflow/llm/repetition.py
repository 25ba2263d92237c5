"""Finding texts that repeat themselves, by suffix arrays over their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parcelflow.llm.batches import coded, split_words, sums_between, text_slices

WINDOW = 5
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "covered_words long, longest_repeat long")


def longest_repeats(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on also occur elsewhere in the same text.

    ``codes`` holds the words of many texts in a row, text i from ``ends[i]`` to
    ``ends[i + 1]``.  The suffix array is built by prefix doubling, which only
    keeps sorting suffixes that are still tied.  A suffix's longest repeat is
    the longer of the common prefixes with its two neighbours.  Repeats under
    four words count as none.
    """
    sizes, count = np.diff(ends), int(codes.max(initial=0)) + 2
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(codes)) + text
    # Every text ends in a mark of its own, so that no repeat runs on or spans texts.
    keys = np.repeat(np.arange(len(sizes)), sizes + 1) * count + count - 1
    keys[place] = text * count + codes
    order = np.argsort(keys, kind="stable")
    rank, tied = _ranked(np.zeros(len(keys), np.int32), order, np.diff(keys[order]) != 0)
    levels, often = [rank], tied[:0]
    while len(tied):
        step = 1 << len(levels) - 1
        if step == 4:
            often = tied
        second = rank[tied + step]
        order = np.lexsort((second, rank[tied]))
        tied, second = tied[order], second[order]
        rank, tied = _ranked(rank, tied, (np.diff(rank[tied]) != 0) | (np.diff(second) != 0))
        levels.append(rank)
    often = often[np.argsort(rank[often])]
    one, two = often[:-1], often[1:]
    common = np.zeros(len(one), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        same = levels[power][one + common] == levels[power][two + common]
        common += same.astype(np.int64) << power
    longest = np.zeros(len(keys), np.int64)
    longest[one] = common
    np.maximum.at(longest, two, common)
    return longest[place]


def _ranked(rank: np.ndarray, order: np.ndarray, differs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New ranks of the suffixes in ``order``, given where one differs from the next, and those
    still tied.  A rank is that of its group's first member, so finer groups stay in place."""
    new, at = rank.copy(), np.arange(len(order))
    first = np.concatenate([[True], differs])
    group = np.diff(rank[order], prepend=-1) != 0
    start = np.maximum.accumulate(np.where(first, at, 0))
    new[order] = rank[order] + start - np.maximum.accumulate(np.where(group, at, 0))
    alone = first & np.append(first[1:], True)
    return new, order[~alone]


def _covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words."""
    at = np.flatnonzero(lengths >= least)
    edges = np.zeros(len(lengths) + 1, np.int64)
    edges[at] += 1
    np.subtract.at(edges, at + lengths[at], 1)
    return (np.cumsum(edges[:-1]) > 0).astype(np.int64)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """How many lines with a word equal an earlier one, by text."""
    lines = pc.split_pattern(texts, "\n")
    codes, distinct = coded(lines.flatten())
    ends = lines.offsets.to_numpy() - lines.offsets[0].as_py()
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    full = pc.match_substring_regex(distinct, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[codes]
    text, codes = text[full], codes[full]
    once = np.unique(text * (len(distinct) + 1) + codes) // (len(distinct) + 1)
    return np.bincount(text, minlength=len(texts)) - np.bincount(once, minlength=len(texts))


def measure_repetition(docs: DataFrame, min_repeat: int = 10) -> DataFrame:
    """Repetition figures for every row of ``docs`` (doc_id, text), over the whole text.

    n_words, word_chars and n_symbols (``#*$%&|<>``) count words between ASCII
    white space, their characters and symbols; n_dup_lines the lines that equal
    an earlier one; n_repeat_words the words in five-word windows that occur
    more than once.  covered_words are those inside maximal repeats of at least
    ``min_repeat`` words and longest_repeat is the length of the longest of
    these.  NULL and empty texts have zeros; repeated rows are measured each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = pc.fill_null(part.column("text"), "")
            words, ends = split_words(texts)
            codes, _ = coded(words)
            lengths = longest_repeats(codes, ends)
            long = np.where(lengths >= min_repeat, lengths, 0)
            longest = np.zeros(len(part), np.int64)
            np.maximum.at(longest, np.repeat(np.arange(len(part)), np.diff(ends)), long)
            figures = [
                np.diff(ends),
                sums_between(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64), ends),
                pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy(zero_copy_only=False),
                _repeated_lines(texts),
                sums_between(_covered(lengths, WINDOW), ends),
                sums_between(_covered(lengths, min_repeat), ends),
                longest,
            ]
            names = ["doc_id", *(x.split()[0] for x in SCHEMA.split(", "))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in figures)], names)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {SCHEMA}")
