"""Flat NumPy representations of a batch of texts: characters, words and word shingles."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tidemark.llm.arrays import splitmix64, expand_spans, sizes_to_offsets

# Character classes. Letters come first, and the classes up to and including DIGIT are word characters.
LETTER, CAPITAL, MARK, DIGIT, SPACE, NEWLINE, PUNCTUATION, SYMBOL = KINDS = range(8)
# Punctuation used in ordinary prose.
PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿…、。，"
# Code point ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han.
UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RaggedArray:
    """Values for all texts in one flat array. Text ``i`` spans ``values[starts[i] : starts[i + 1]]``."""

    values: np.ndarray
    starts: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.sizes)


class Alphabet:
    """Lookup tables for the character class and lowercase form of every code point. Built once per task."""

    def __init__(self) -> None:
        self.folded = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = self.folded.copy().view("<U1")
        self.kinds = np.full(len(characters), SYMBOL, np.uint8)
        self.kinds[np.strings.isalpha(characters)] = LETTER
        self.kinds[np.strings.istitle(characters) & (self.kinds == LETTER)] = CAPITAL
        self.kinds[np.strings.isdecimal(characters)] = DIGIT
        self.kinds[np.strings.isspace(characters)] = SPACE
        self.kinds[ord("\n")] = NEWLINE
        self.kinds[list(map(ord, PROSE_PUNCTUATION))] = PUNCTUATION
        # Combining marks used by written languages are all in the first two Unicode planes.
        unclassified = np.flatnonzero(self.kinds[:0x20000] == SYMBOL).tolist()
        self.kinds[
            [
                code_point
                for code_point in unclassified
                if unicodedata.category(chr(code_point))[0] == "M"
            ]
        ] = MARK
        capitals = np.flatnonzero(self.kinds == CAPITAL)
        self.folded[capitals] = [
            ord(chr(code_point).lower()[0]) for code_point in capitals.tolist()
        ]
        self.unspaced = np.zeros(len(characters), bool)
        for first, last in UNSPACED_SCRIPT_RANGES:
            self.unspaced[first : last + 1] = True
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def words(self, characters: RaggedArray) -> RaggedArray:
        """Return a case-insensitive hash of each word, defined as a run of letters, marks and digits."""
        return self._hashed(characters, self.kinds.take(characters.values) <= DIGIT)

    def terms(self, characters: RaggedArray) -> RaggedArray:
        """Like :meth:`words`, but treat each character as a word in scripts written without spaces."""
        is_word_char = self.kinds.take(characters.values) <= DIGIT
        is_unspaced = self.unspaced.take(characters.values)
        split_points = (
            np.flatnonzero(
                is_word_char[1:]
                & is_word_char[:-1]
                & (is_unspaced[1:] | is_unspaced[:-1])
            )
            + 1
        )
        return self._hashed(characters, is_word_char, split_points)

    def lines(self, characters: RaggedArray) -> RaggedArray:
        """Return a case-insensitive hash of each non-empty line."""
        return self._hashed(characters, characters.values != ord("\n"))

    def _hashed(
        self,
        characters: RaggedArray,
        mask: np.ndarray,
        split_points: Sequence[int] = (),
    ) -> RaggedArray:
        """Compute a polynomial hash of each run of characters selected by ``mask``, using prefix sums."""
        size = len(mask)
        if len(self._powers) < size:
            self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
            )
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.multiply(
            self.folded.take(characters.values),
            self._powers[:size],
            out=prefix_sums[1:],
        )
        np.cumsum(prefix_sums, out=prefix_sums)
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        if len(split_points):
            boundaries = np.sort(
                np.concatenate([boundaries, split_points, split_points])
            )
        starts, ends = boundaries[::2], boundaries[1::2]
        hashes = splitmix64(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
        )
        return RaggedArray(hashes, np.searchsorted(starts, characters.starts))


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Convert texts to code points, appending a newline to each text."""
    lines = [text + "\n" for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    return RaggedArray(
        code_points.astype(np.intp), sizes_to_offsets(list(map(len, lines)))
    )


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of ``width`` consecutive words. A shorter text yields one shingle, or none if it has no words."""
    sizes = words.sizes
    pad_offsets = np.arange(len(sizes)) * (width - 1)
    padded = np.zeros(len(words.values) + (len(sizes) + 1) * (width - 1), np.uint64)
    padded[expand_spans(words.starts[:-1] + pad_offsets, sizes)] = words.values
    num_windows = len(padded) - width + 1
    hashes = padded[:num_windows].copy()
    for shift in range(1, width):
        hashes *= np.uint64(_HASH_BASE)
        hashes += padded[shift : shift + num_windows]
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return RaggedArray(
        splitmix64(hashes[expand_spans(words.starts[:-1] + pad_offsets, counts)]),
        sizes_to_offsets(counts),
    )


def count_unique_values(ragged: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct values in ascending order, along with their counts in that text."""
    values = ragged.values.copy()
    for start, end in pairwise(ragged.starts.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[ragged.starts] = True
    run_offsets = np.flatnonzero(is_run_start)
    return RaggedArray(
        values[run_offsets[:-1]], np.searchsorted(run_offsets, ragged.starts)
    ), np.diff(run_offsets)
