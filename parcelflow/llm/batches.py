"""Arrow helpers for operators that work on whole texts inside Spark tasks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time by one task; its arrays take some twenty times as much memory.
SLICE_BYTES = 4 << 20
# Stands where a text may be cut into units that are encoded alone.
UNIT_MARK = "\x01"


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with at most ``max_bytes`` of text.

    A longer text comes alone and whole.  Empty batches are left out.  Arrow
    memory that earlier runs no longer need is given back before the next one, as
    a worker would otherwise hold it through all later tasks.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, stop - at)
            pa.default_memory_pool().release_unused()
            at = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, and each text's first word's place (one more at the end).

    NULL counts as a text without words.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, ends = parts.flatten(), parts.offsets.to_numpy() - parts.offsets[0].as_py()
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return words.filter(full), before[ends]


def coded(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word as a number, and the distinct words by number."""
    found = words.dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False), found.dictionary


def sums_between(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (first axis) between consecutive places in ``ends``."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype),
                            np.cumsum(values, axis=0)])
    return total[ends[1:]] - total[ends[:-1]]


class UnitEncoder(ABC):
    """Token ids of whole texts from those of their distinct units, each encoded once."""

    # Distinct units after which a worker starts a new memory of their ids; it keeps the one before as well.
    remembered = 500_000

    def __init__(self):
        self._forget()
        self._forget()

    @abstractmethod
    def unit_ids(self, units: list[str]) -> list[bytes]:
        """The ids of each unit, as 32-bit numbers in a row."""

    def prepared(self, texts: pa.Array) -> pa.Array:
        """The texts as they are to be encoded."""
        return texts

    @abstractmethod
    def marked(self, texts: pa.Array) -> pa.Array:
        """Prepared texts with ``UNIT_MARK`` between units."""

    def _forget(self) -> None:
        """Drop the older memory and start a new one."""
        self._older = getattr(self, "_known", {})
        self._known: dict[str, bytes] = {}

    def _ids_of(self, units: list[str]) -> list[bytes]:
        """``unit_ids``, but only units that aren't remembered are encoded."""
        if len(self._known) + len(units) > self.remembered:
            self._forget()
        known, older = self._known, self._older
        new = []
        for unit in units:
            if unit not in known:
                if unit in older:
                    known[unit] = older[unit]
                else:
                    new.append(unit)
        known.update(zip(new, self.unit_ids(new)))
        return [known[unit] for unit in units]

    def split(self, texts: pa.Array) -> pa.Array:
        """The units of each text.  A text that holds the mark itself is one unit."""
        texts = self.prepared(texts)
        parts, own = pc.split_pattern(self.marked(texts), UNIT_MARK), pc.match_substring(texts, UNIT_MARK)
        if pc.any(own).as_py():
            parts = pa.array([[t] if o else p for t, o, p in
                              zip(texts.to_pylist(), own.to_pylist(), parts.to_pylist())],
                             pa.list_(pa.string()))
        return parts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's begin (one more at the end)."""
        parts = self.split(texts)
        codes, distinct = coded(parts.flatten())
        found = self._ids_of(distinct.to_pylist())
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, sizes = (np.cumsum(size) - size)[codes], size[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.frombuffer(b"".join(found), np.uint32)[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
