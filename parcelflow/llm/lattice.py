"""All ways to split words into the pieces of a fixed vocabulary, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
# Leading bits of a hash by which most substrings are ruled out.
_FIRST_BITS = 20
_OTHER_BITS = np.uint64(64 - _FIRST_BITS)
# Letters times piece lengths held at a time.
_CELLS = 1 << 20


class PieceIndex:
    """Finds pieces inside words: substring hashes probe the sorted hashes of the pieces."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        self._powers = np.cumprod(np.r_[np.uint64(1), np.full(self.longest, _BASE)], dtype=np.uint64)
        keys = np.zeros(len(pieces), np.uint64)
        sizes = np.array([len(p) for p in pieces])
        for n in np.unique(sizes):
            at = np.flatnonzero(sizes == n)
            keys[at] = self._prefix_hashes(letters([pieces[i] for i in at]))[:, -1]
        order = np.argsort(keys, kind="stable")
        self._keys, self._ids = np.append(keys[order], np.uint64(0)), np.append(order, -1)
        # Most substrings are no piece; their first bits already tell.
        self._likely = np.zeros(1 << _FIRST_BITS, bool)
        self._likely[keys >> _OTHER_BITS] = True

    @staticmethod
    def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
        """Rolling hash of every prefix of every row, the empty one first."""
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * _BASE + codes[:, i] + np.uint64(1)
        return out

    def matches(self, codes: np.ndarray) -> np.ndarray:
        """Piece number for [word, end - 1, length - 1], or -1, of words of equal length."""
        words, size = codes.shape
        found = np.full((words, size, self.longest), -1, np.int32)
        hashes = self._prefix_hashes(codes)
        for n in range(1, min(size, self.longest) + 1):
            keys = hashes[:, n:] - hashes[:, :-n] * self._powers[n]
            row, end = np.nonzero(self._likely[keys >> _OTHER_BITS])
            keys = keys[row, end]
            at = np.searchsorted(self._keys[:-1], keys)
            found[row, end + n - 1, n - 1] = np.where(self._keys[at] == keys, self._ids[at], -1)
        return found


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, one row each."""
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    return flat.reshape(len(words), -1).astype(np.uint64)


def by_length(words: list[str], longest_piece: int) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Groups of words of equal length, small enough to be handled at once: (places, words)."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        if len(same) and sizes[same[0]]:
            step = max(1, _CELLS // int(sizes[same[0]] * longest_piece))
            for i in range(0, len(same), step):
                at = same[i:i + step]
                yield at, [words[k] for k in at]
