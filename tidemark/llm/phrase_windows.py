"""Sliding word windows stored as flat arrays, used as the transactions for phrase counting.

A window starts at each word and extends to the end of its text segment, up to the maximum phrase length.
Every occurrence of a phrase is therefore a prefix of exactly one window, and all windows for that phrase
share their first two words. Each word also gets a single-word window, used for unigram counts.

A window is serialized as its space-separated words followed by a newline.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    splitmix64,
    expand_spans,
    sizes_to_offsets,
)

# Phrases never cross a segment delimiter; word separators only split words.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"

_LETTER, _BLANK, _PIECE_END = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[list(WORD_SEPARATORS)], _BYTE_CLASSES[list(SEGMENT_DELIMITERS)] = (
    _BLANK,
    _PIECE_END,
)
_BYTE_PAIR_HASHES = splitmix64(np.arange(1, 2**16 + 1, dtype=np.uint64))
_SPACE, _LINE_END = b" \n"


@dataclass(frozen=True)
class PhraseWindows:
    """Word windows for a batch of texts. Window ``i`` spans ``sizes[i]`` entries of ``words`` from index ``firsts[i]``."""

    words: pa.Array
    firsts: np.ndarray
    sizes: np.ndarray
    # Per window: the index of its source text, and a hash of its first two words.
    owners: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_words: int) -> PhraseWindows:
        """Build windows from non-null texts, lowercasing only A-Z."""
        data, text_offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
        data = np.insert(data, text_offsets[1:], _LINE_END)
        byte_classes = _BYTE_CLASSES[data]
        in_word = byte_classes == _LETTER
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        word_starts = boundaries[::2].copy()
        word_ends = boundaries[1::2]
        data[word_ends], in_word[word_ends] = _SPACE, True
        word_bytes = data[in_word]
        offsets = sizes_to_offsets(word_ends - word_starts + 1)

        word_indices = np.arange(len(word_starts))
        segment_ends = word_starts.searchsorted(
            np.flatnonzero(byte_classes == _PIECE_END)
        )
        max_sizes = np.minimum(
            np.repeat(segment_ends, np.diff(segment_ends, prepend=0)) - word_indices,
            max_words,
        )
        multiword_starts = np.flatnonzero(max_sizes > 1)
        text_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(
                word_starts.searchsorted(text_offsets + np.arange(len(text_offsets)))
            ),
        )
        hashes = _hash_words(word_bytes, offsets)
        window_starts = np.append(word_indices, multiword_starts)
        prefix_hashes = np.append(
            hashes,
            splitmix64(
                hashes[multiword_starts] + np.uint64(3) * hashes[multiword_starts + 1]
            ),
        )
        sizes = np.append(np.ones_like(word_indices), max_sizes[multiword_starts])
        return cls(
            to_binary_array(word_bytes, offsets),
            window_starts,
            sizes,
            text_indices[window_starts],
            prefix_hashes,
        )

    @property
    def n_bytes(self) -> np.ndarray:
        """The serialized size of each window in bytes."""
        _, offsets = to_bytes_and_offsets(self.words)
        return offsets[self.firsts + self.sizes] - offsets[self.firsts]

    def written(self) -> pa.Array:
        data, word_offsets = to_bytes_and_offsets(
            self.words.take(expand_spans(self.firsts, self.sizes))
        )
        data = data.copy()
        window_offsets = word_offsets[sizes_to_offsets(self.sizes)]
        data[window_offsets[1:] - 1] = _LINE_END
        return to_binary_array(data, window_offsets)


def count_phrases(
    window_bytes: np.ndarray,
    window_counts: np.ndarray,
    phrase_filter: Callable[[pa.Array, np.ndarray], np.ndarray],
) -> pa.Table:
    """Count phrases in serialized windows weighted by ``window_counts``, returning ``phrase, occurrences``.

    Phrases are counted in order of increasing length, and ``phrase_filter(phrases, counts)`` selects which
    to keep at each length. Rejected phrases of two or more words are pruned and not extended.
    """
    word_ends = np.flatnonzero((window_bytes == _SPACE) | (window_bytes == _LINE_END))
    last_word_indices = np.flatnonzero(window_bytes[word_ends] == _LINE_END)
    sizes = np.diff(last_word_indices, prepend=-1)
    starts = np.append(0, word_ends[last_word_indices[:-1]] + 1)
    results = []
    active_rows = np.flatnonzero(sizes == 1)
    for length in range(1, sizes.max() + 1):
        bounds = np.stack(
            [
                starts[active_rows],
                word_ends[last_word_indices[active_rows] - sizes[active_rows] + length],
            ],
            axis=1,
        )
        spans = to_binary_array(window_bytes, np.append(bounds, len(window_bytes)))
        encoded = spans.take(np.arange(0, bounds.size, 2)).dictionary_encode()
        phrase_ids = encoded.indices.to_numpy()
        counts = np.bincount(
            phrase_ids, window_counts[active_rows], len(encoded.dictionary)
        ).astype(np.int64)
        keep_mask = phrase_filter(encoded.dictionary, counts)
        phrases = (
            encoded.dictionary.filter(keep_mask).cast(pa.binary()).cast(pa.string())
        )
        results.append(pa.table({"phrase": phrases, "occurrences": counts[keep_mask]}))
        active_rows = (
            np.flatnonzero(sizes > 1)
            if length == 1
            else active_rows[keep_mask[phrase_ids] & (sizes[active_rows] > length)]
        )
    return pa.concat_tables(results)


def _hash_words(word_bytes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each word by summing its byte-pair hashes. Used only for load balancing, so collisions are harmless."""
    byte_pairs = (np.roll(word_bytes, 1).astype(np.uint16) << 8) | word_bytes
    return splitmix64(np.add.reduceat(_BYTE_PAIR_HASHES[byte_pairs], offsets[:-1]))
