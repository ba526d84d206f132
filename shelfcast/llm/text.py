"""Vectorized case folding, word splitting and shingling for batches of texts, using NumPy."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np

CODE_BITS = 18
"""Every letter and digit in Unicode has a code point of at most this many bits."""

_HASH_BASE = 0x9E3779B97F4A7C15
_MIN_POWERS = 1 << 19


@cache
def _folding_table(categories: str) -> np.ndarray:
    characters = map(chr, range(1 << CODE_BITS))
    return np.array(
        [
            ord(c.lower()[0]) * (unicodedata.category(c)[0] in categories)
            for c in characters
        ],
        np.uint32,
    )


def fold_to_code_points(
    texts: Sequence[str], categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one array of lower-case code points, along with the start offset of each text.

    Characters outside the major Unicode ``categories`` map to 0. One 0 precedes every text and two follow the last.
    """
    code_points = np.frombuffer(f" {' '.join(texts)}  ".encode("utf-32-le"), "<u4")
    starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return _folding_table(categories).take(code_points, mode="clip"), starts


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 32)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 29)


@lru_cache(maxsize=1)
def _hash_base_powers(count: int) -> tuple[np.ndarray, ...]:
    """Return the powers of the hash base and of its inverse, modulo 2**64."""
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


class Words:
    """The words in a batch of texts, defined as case-insensitive runs of letters, marks and digits.

    Word ``i`` spans ``starts[i]:ends[i]`` of the case-folded code point array. Text ``t`` begins at offset
    ``text_starts[t]`` and contains the words ``first[t]:first[t + 1]``.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self._codes, self.text_starts = fold_to_code_points(texts, "LMN")
        is_word_char = self._codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        powers, self._inverse_powers = _hash_base_powers(
            max(len(self._codes), _MIN_POWERS)
        )
        self._running_hash = np.cumsum(self._codes * powers[: len(self._codes)])

    def spelled(self, text_index: int) -> list[str]:
        """Return the words of one text as lower-case strings."""
        code_points = self._codes[
            self.text_starts[text_index] : self.text_starts[text_index + 1]
        ]
        return code_points.tobytes().decode("utf-32-le").replace("\0", " ").split()

    def hashes(self, max_chars: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_chars`` characters."""
        ends = (
            self.ends
            if max_chars is None
            else np.minimum(self.ends, self.starts + max_chars)
        )
        shifted_hashes = (
            self._running_hash[ends - 1] - self._running_hash[self.starts - 1]
        )
        return _mix_hash_bits(shifted_hashes * self._inverse_powers[self.starts])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in order, and the shingle count per text.

        A text with fewer than ``width`` words yields one shingle; a text without words yields none.
        """
        n_words = np.diff(self.first)
        padded_sizes = np.where(n_words > 0, np.maximum(n_words, width), 0)
        padded_starts = np.cumsum(padded_sizes) - padded_sizes
        padded = np.zeros(padded_sizes.sum() + width, np.uint64)
        padded[ragged_range(padded_starts, n_words)] = self.hashes()
        rolling_hashes = padded[:-width]
        for step in range(1, width):
            rolling_hashes = (
                rolling_hashes * np.uint64(_HASH_BASE) + padded[step : step - width]
            )
        counts = np.maximum(padded_sizes - width + 1, 0)
        return (
            _mix_hash_bits(rolling_hashes[ragged_range(padded_starts, counts)]),
            counts,
        )
