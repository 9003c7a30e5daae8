"""Byte-level byte-pair encoding and decoding with a hierarchical-bitmap rank queue.

The bytes of all pre-tokens in a batch form one linked list. Each merge rank has a bucket of the
positions where its pair occurs, and a bitmap of the non-empty buckets yields the lowest rank by
find-first-set. Entries invalidated by a merge are deleted lazily: they are skipped when their bucket
is popped. The running time is therefore roughly linear in the byte count, regardless of pre-token length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tidemark.errors import InputError
from tidemark.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    concat_lists,
    to_list_array,
    iter_slices,
    sizes_to_offsets,
)
from tidemark.llm.frames import sanitize_text
from tidemark.llm.tokenizing import (
    Encoder,
    CachingEncoder,
    serialize_token_ids,
    encode_in_slices,
)

# The GPT-2 pre-tokenization pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel greater than any rank. Marks pairs that are not in the vocabulary and separates pre-tokens.
_NO_RANK = 2**31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has a Base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, file))
        }


class RankQueue:
    """Bucket queue of positions by rank. Each upper-level bitmap bit flags a nonzero 64-bit word in the level below."""

    def __init__(self, n_ranks: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-n_ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(positions)
            return
        self._buckets[rank] = [positions]
        for words in self._levels:
            rank, bit = divmod(rank, 64)
            words[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the bucket with the lowest rank and return its rank and positions."""
        rank = 0
        for words in reversed(self._levels):
            rank = 64 * rank + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self._levels:
            index //= 64
            words[index] &= words[index] - 1
            if words[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class BytePairCodec:
    """Encodes and decodes Arrow arrays within a task, with the same ids as the tiktoken library."""

    def __init__(
        self, tokens: pa.Array, pairs: np.ndarray, pair_ranks: np.ndarray, pattern: str
    ) -> None:
        self._tokens = tokens
        self._pairs = pairs
        self._pair_ranks = pair_ranks
        self._pattern = regex.compile(pattern)
        single_bytes = to_binary_array(np.arange(256, dtype=np.uint8), np.arange(257))
        self._byte_ranks = pc.index_in(single_bytes, tokens).to_numpy().astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        matches = list(map(self._pattern.findall, texts.to_numpy(zero_copy_only=False)))
        pre_tokens_by_text = pa.array(matches, pa.large_list(pa.large_string()))
        pre_tokens = pre_tokens_by_text.values.cast(pa.large_binary())
        return concat_lists(
            self._merge(pre_tokens), pre_tokens_by_text.offsets.to_numpy()
        )

    def decode(self, packed_ids: pa.Array) -> pa.BinaryArray:
        data, offsets = to_bytes_and_offsets(packed_ids)
        if (offsets % 4).any():
            raise InputError("Token ids must be 32-bit integers")
        token_ids = data.view("<u4")
        tokens = self._tokens.take(
            pa.array(token_ids, mask=token_ids >= len(self._tokens))
        )
        if tokens.null_count:
            raise InputError("A token id is not in the vocabulary")
        token_bytes, token_offsets = to_bytes_and_offsets(tokens)
        return to_binary_array(token_bytes, token_offsets[offsets // 4]).cast(
            pa.binary()
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = (left << 32) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        symbols, boundaries = self._first_symbols(pre_tokens)
        next_pos = np.arange(1, len(symbols) + 1)
        prev_pos = np.arange(-1, len(symbols) - 1)
        # Rank of the pair starting at each position. A queue entry with a different rank is stale.
        current_ranks = np.full(len(symbols), _NO_RANK)
        queue = RankQueue(len(self._tokens))

        def enqueue(positions: np.ndarray, ranks: np.ndarray) -> None:
            current_ranks[positions] = ranks
            entries = np.sort(((ranks << 32) | positions)[ranks != _NO_RANK])
            if len(entries):
                ranks = entries >> 32
                positions = entries & 0xFFFFFFFF
                bucket_offsets = [
                    0,
                    *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(),
                    len(ranks),
                ]
                for rank, (start, end) in zip(
                    ranks[bucket_offsets[:-1]].tolist(), pairwise(bucket_offsets)
                ):
                    queue.push(rank, positions[start:end])

        enqueue(np.arange(len(symbols) - 1), self._rank_of(symbols[:-1], symbols[1:]))
        while queue:
            rank, entries = queue.pop()
            entries = np.sort(entries[current_ranks[entries] == rank])
            if not len(entries):
                continue
            left = _drop_overlapping_pairs(entries, next_pos)
            before = prev_pos[left]
            after = next_pos[next_pos[left]]
            follows_merge = np.append(False, after[:-1] == left[1:])
            left_ranks = self._rank_of(
                np.where(follows_merge, rank, symbols[before]), rank
            )
            right_ranks = self._rank_of(rank, symbols[after])
            # A new pair of equal or lower rank preempts the rest of the bucket. Trained vocabularies have no such pairs.
            preempts_bucket = np.minimum(left_ranks, right_ranks) <= rank
            if preempts_bucket.any():
                prefix = slice(preempts_bucket.argmax() + 1)
                left = left[prefix]
                after = after[prefix]
                follows_merge = follows_merge[prefix]
                left_ranks = left_ranks[prefix]
                right_ranks = right_ranks[prefix]
                queue.push(rank, entries[entries > left[-1]])
            right = next_pos[left]
            symbols[left], symbols[right], current_ranks[right] = (
                rank,
                _NO_RANK,
                _NO_RANK,
            )
            next_pos[left], prev_pos[after] = after, left
            is_run_end = ~np.append(follows_merge[1:], False)
            enqueue(
                np.append(prev_pos[left], left[is_run_end]),
                np.append(left_ranks, right_ranks[is_run_end]),
            )
        token_positions = np.flatnonzero(symbols != _NO_RANK)
        return to_list_array(
            symbols[token_positions].astype(np.uint32),
            np.searchsorted(token_positions, boundaries),
        )

    def _first_symbols(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols (one per byte, or one per in-vocabulary pre-token) and the separator positions."""
        token_ids = pc.index_in(pre_tokens, self._tokens)
        data, offsets = to_bytes_and_offsets(
            pc.if_else(
                token_ids.is_valid(), pa.scalar(b" ", pa.large_binary()), pre_tokens
            )
        )
        symbols = self._byte_ranks[data]
        symbols[offsets[:-1][token_ids.is_valid().to_numpy(zero_copy_only=False)]] = (
            token_ids.drop_null().to_numpy()
        )
        return np.insert(symbols, offsets, _NO_RANK), sizes_to_offsets(
            np.diff(offsets) + 1
        )


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run, such as ``aaaaa``, starting from the left."""
    overlapping = next_pos[positions[:-1]] == positions[1:]
    if not overlapping.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(np.append(False, overlapping), 0, indices)
    )
    return positions[(indices - run_starts) % 2 == 0]


class BytePairVocabulary:
    """Ranked tokens, broadcast once to the executors, and a split pattern. All 256 byte values must be tokens."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pairs, pair_ranks = np.array([*sorted(merges), (2**63 - 1, _NO_RANK)]).T.copy()
        tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._tables = spark.sparkContext.broadcast((tokens, pairs, pair_ranks))
        self._pattern = pattern

    def codec(self) -> BytePairCodec:
        return BytePairCodec(*self._tables.value, self._pattern)

    def encoder(self) -> Encoder:
        """Return an encoder, with per-word caching only if the pattern is known to split at word boundaries."""
        encode = self.codec().encode
        return CachingEncoder(encode) if self._pattern == SPLIT_PATTERN else encode


def encode_texts(documents_df: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Add ``token_ids``: the ids of the full ``text``, packed as little-endian unsigned 32-bit integers.

    Null or empty text yields no ids, and there are no special tokens. Pairs of equal rank are merged
    left to right. Rows are encoded independently, so duplicates are preserved and there is no shuffle.
    An existing ``token_ids`` column is overwritten, and empty input yields empty output.
    """

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        for texts in batches:
            for _, ids in encode_in_slices(encoder, texts):
                yield serialize_token_ids(ids)

    return documents_df.withColumn("token_ids", encode(sanitize_text()))


def decode_ids(df: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Add ``decoded``: the bytes decoded from ``token_ids``, or empty bytes if the ids are null.

    The column is binary because a partial token sequence may end in the middle of a character.
    An out-of-vocabulary id fails the job.
    An existing ``decoded`` column is overwritten, and empty input yields empty output.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = vocabulary.codec()
        for packed_ids in batches:
            for _, chunk in iter_slices(packed_ids):
                yield codec.decode(chunk)

    return df.withColumn("decoded", decode(coalesce("token_ids", lit(b""))))
