"""Count tokens for a SentencePiece byte-pair encoding (BPE) model without producing token ids.

A text starts as a linked list with one symbol per character. A heap holds the adjacent pairs that
form a vocabulary piece, and the lowest-ranked pair is merged until none remain. Each merge removes
one symbol, so the token count is the initial symbol count minus the number of merges.

A merge never spans two bytes that aren't adjacent in any piece. Texts are split into segments at
those boundaries, and a task runs merges only for segments whose counts aren't already cached.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tidemark.errors import InputError
from tidemark.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    iter_slices,
    sizes_to_offsets,
)
from tidemark.llm.frames import sanitize_text

# Size limits for each slice of text and for each worker's segment cache.
SLICE_BYTES = 4 << 20
MEMORY_BYTES = 32 << 20

# SentencePiece's space marker. It is mapped back to a space so that splitting can detect it from a single byte.
_SPACE_MARKER = "▁"
_VALIDATION_TEXT = "It's  1234 km, isn't it?\r\n\n      <s>Été; x=a*b\t我们 😀 ▁ "


def count_merges(symbols: str, ranks: Mapping[str, float]) -> int:
    """Count the BPE merges of adjacent symbols, applied lowest rank first with ties going to the leftmost pair."""
    size, get_rank = len(symbols), ranks.get
    # Symbols are indexed by their first character. A removed symbol links to the end sentinel, which links to -1.
    next_pos = [*range(1, size + 1), -1]
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(symbols[i : i + 2])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        if next_pos[right] != end:
            continue
        next_pos[left], next_pos[right], prev_pos[end] = end, size, left
        num_merges += 1
        if left and (rank := get_rank(symbols[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], end))
        if end < size and (rank := get_rank(symbols[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, next_pos[end]))
    return num_merges


class TokenCounter:
    """Counts tokens using one model's lookup tables. SentencePiece only parses the model and normalizes the texts."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        if sum(map(processor.is_byte, piece_ids)) != 256:
            raise InputError(
                "Tokens can be counted only for a model with byte fallback"
            )
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
        )
        self._normalize = processor.normalize
        self._ranks = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARKER, " "
            ): -processor.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._characters = {piece for piece in self._ranks if len(piece) == 1}
        self._separable = _separable_pairs(pa.array(list(self._ranks)))
        self._stretches = pa.chunked_array([], pa.large_binary())
        self._counts = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        normalized = [
            self._normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = to_bytes_and_offsets(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[_byte_pairs(data)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        counts = self._count_distinct(segments.dictionary)[segments.indices.to_numpy()]
        return np.diff(sizes_to_offsets(counts)[boundaries.searchsorted(offsets)])

    def _count_distinct(self, segments: pa.Array) -> np.ndarray:
        """Return the token count of each distinct segment, caching the results.

        A full cache evicts its newer half, because the most common segments tend to be seen first.
        """
        if self._stretches.nbytes + self._counts.nbytes > MEMORY_BYTES:
            older_half = self._stretches.chunks[: self._stretches.num_chunks // 2]
            self._stretches = pa.chunked_array(older_half, pa.large_binary())
            self._counts = self._counts[: len(self._stretches)]
        hit_indices = pc.index_in(self._stretches, segments)
        counts = np.zeros(len(segments), np.int64)
        counts[hit_indices.drop_null().to_numpy()] = self._counts[
            hit_indices.is_valid().to_numpy()
        ]
        miss_indices = np.flatnonzero(counts == 0)
        uncached = segments.take(miss_indices)
        counts[miss_indices] = [
            self._count(segment)
            for segment in uncached.cast(pa.large_string()).to_numpy(False)
        ]
        self._stretches = pa.chunked_array([*self._stretches.chunks, uncached])
        self._counts = np.append(self._counts, counts[miss_indices])
        return counts

    def _count(self, segment: str) -> int:
        """Count the tokens in a segment. Out-of-vocabulary characters fall back to one token per byte."""
        num_symbols = len(segment)
        if not self._characters.issuperset(segment):
            num_symbols = sum(
                1 if character in self._characters else len(character.encode())
                for character in segment
            )
        return num_symbols - count_merges(segment, self._ranks)


class SentencePieceModel:
    """A SentencePiece ``.model`` file, read on the driver and broadcast once.

    It must be a BPE model with byte fallback. Other model types, and models with user-defined or
    unused pieces, are rejected if the token count of a validation text differs from SentencePiece's.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, "rb") as file:
            model = file.read()
        processor = SentencePieceProcessor(model_proto=model)
        unranked_ids = (
            i
            for i in range(processor.get_piece_size())
            if processor.is_unused(i) or not processor.get_score(i)
        )
        samples = [_VALIDATION_TEXT, *map(processor.id_to_piece, unranked_ids)]
        if TokenCounter(model)(pa.array(samples)).tolist() != [
            len(processor.encode(sample)) for sample in samples
        ]:
            raise InputError(
                f"The model at {path} doesn't split texts by ranked merges alone"
            )
        self._model = spark.sparkContext.broadcast(model)

    def counter(self) -> TokenCounter:
        """Return this worker's counter, whose cache is reused across tasks."""
        return _get_token_counter(self._model.value)


def count_tokens(documents: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add or replace the ``n_tokens`` column with the token count of the full ``text``.

    No BOS or EOS token is added, and literals such as ``<s>`` are treated as ordinary text. A null or
    empty text has zero tokens. Rows are counted independently, so duplicates are preserved, empty input
    gives empty output and there is no shuffle. An unsplittable segment of n characters takes O(n log n).
    """

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, text_slice in iter_slices(texts, SLICE_BYTES, len(texts)):
                yield pa.array(model.counter()(text_slice))

    return documents.withColumn("n_tokens", count_tokens_udf(sanitize_text()))


@lru_cache(maxsize=1)
def _get_token_counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return (data[:-1].astype(np.uint16) << 8) | data[1:]


def _separable_pairs(pieces: pa.Array) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and don't occur in any piece."""
    data, offsets = to_bytes_and_offsets(pieces)
    separable = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
    separable[np.delete(_byte_pairs(data), offsets[1:-1] - 1)] = False
    return separable
