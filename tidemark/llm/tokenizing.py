"""Batch tokenization with a word-level cache.

Byte-pair tokenizers encode each word independently, and most words in a corpus are duplicates.
Texts are therefore split at guaranteed token boundaries, and each task encodes only uncached words.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidemark.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    concat_lists,
    to_list_array,
    iter_slices,
    sizes_to_offsets,
)

Encoder = Callable[[pa.Array], pa.LargeListArray]

# Size limits for the text encoded per call and for the per-task cache of words and token ids.
SLICE_BYTES = 4 << 20
MEMORY_BYTES = 32 << 20

# Covers every type of boundary that `split_into_words` splits on.
_VALIDATION_TEXT = "It's  1234 km, isn't it?\n\n  Yes!!\nÉté; x=a*b (c#)\t d.\r\nA-z_y \n \n我们 ́e \"q\": a.b/c\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _build_boundary_table() -> np.ndarray:
    """Build a byte-pair lookup table: bit 0 marks a word boundary between the bytes, bit 1 before the first."""
    byte = np.arange(256)
    is_visible = (byte > 0x20) & (byte < 0x7F)
    is_letter = ((byte | 0x20) >= ord("a")) & ((byte | 0x20) <= ord("z"))
    # Exclude the UTF-8 lead bytes that can start non-ASCII whitespace.
    is_non_space = is_visible | ((byte >= 0xC3) & ~np.isin(byte, [0xE1, 0xE2, 0xE3]))
    table = np.zeros((256, 256), np.uint8)
    table[np.ix_(is_visible, list(b" \n"))] = 1
    table[np.ix_(is_letter, list(b'!"#$%&()*,.:;?'))] = 1
    table[ord(" "), is_non_space] = 2
    table[ord("\n"), is_non_space] = 3
    return table.ravel()


_WORD_BOUNDARIES = _build_boundary_table()


def split_into_words(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts losslessly, returning the words (with their leading space) and each text's word offset.

    The GPT-2 and CLIP pre-tokenization patterns end a match at each of these boundaries, regardless of context.
    """
    data, text_offsets = to_bytes_and_offsets(texts)
    pair_flags = _WORD_BOUNDARIES[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    pair_flags[text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1] = 0
    is_boundary = np.zeros(len(data) + 1, np.uint8)
    is_boundary[1 : len(pair_flags) + 1] = pair_flags & 1
    is_boundary[: len(pair_flags)] |= pair_flags >> 1
    is_boundary[text_offsets] = 1
    word_offsets = np.flatnonzero(is_boundary.view(bool))
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


class CachingEncoder:
    """Wrap an encoder with a word-level cache that evicts its least frequently used half when full."""

    def __init__(self, encode: Encoder) -> None:
        self._encode = encode
        self._words = pa.chunked_array([], pa.large_binary())
        self._ids = pa.chunked_array([], pa.large_list(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            keep_mask = np.zeros(len(self._uses), bool)
            keep_mask[np.argsort(-self._uses, kind="stable")[: len(keep_mask) // 2]] = (
                True
            )
            self._words, self._ids, self._uses = (
                self._words.filter(keep_mask),
                self._ids.filter(keep_mask),
                self._uses[keep_mask],
            )
        words, text_offsets = split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        # Look up cached words in the batch's much smaller dictionary to keep the hash table small.
        dict_indices = pc.index_in(self._words, dict_encoded.dictionary)
        is_hit = dict_indices.is_valid()
        hit_indices = dict_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(dict_encoded.dictionary)), hit_indices)
        new_words = dict_encoded.dictionary.take(miss_indices)
        new_ids = self._encode(new_words.cast(pa.large_string()))
        ids = pa.concat_arrays([*self._ids.filter(is_hit).chunks, new_ids])
        row_indices = np.empty(len(ids), np.int32)
        row_indices[np.append(hit_indices, miss_indices)] = np.arange(len(ids))

        self._uses = np.append(
            self._uses + is_hit.to_numpy(), np.zeros(len(miss_indices), np.int32)
        )
        self._words = pa.chunked_array([*self._words.chunks, new_words])
        self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        pa.default_memory_pool().release_unused()
        return concat_lists(
            ids.take(row_indices[dict_encoded.indices.to_numpy()]), text_offsets
        )


def serialize_token_ids(ids: pa.LargeListArray) -> pa.BinaryArray:
    """Serialize token id lists as little-endian uint32 bytes, the format stored in DataFrames."""
    offsets = ids.offsets.to_numpy()
    return to_binary_array(
        ids.flatten().to_numpy().astype("<u4", copy=False), 4 * (offsets - offsets[0])
    ).cast(pa.binary())


class HuggingFaceTokenizer:
    """A ``tokenizer.json`` of the tokenizers library, which the application reads and sends to its tasks.

    No special tokens are added, and their spellings in a text count as ordinary text. A tokenizer
    that encodes a probe text differently word by word is always given whole texts.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        self._definition = spark.sparkContext.broadcast(definition)
        self.vocabulary_size = Tokenizer.from_str(definition).get_vocab_size()
        base_encoder = _load_hugging_face_encoder(definition)
        validation_texts = pa.array([_VALIDATION_TEXT])
        self.by_word = CachingEncoder(base_encoder)(validation_texts).equals(
            base_encoder(validation_texts)
        )

    def open(self, end_id: int | None = None) -> Encoder:
        """Create a per-task encoder that appends ``end_id``, if given, to each encoded text."""
        encode = _load_hugging_face_encoder(self._definition.value)
        encode = CachingEncoder(encode) if self.by_word else encode

        def encode_with_end_token(texts: pa.Array) -> pa.LargeListArray:
            ids = encode(texts)
            offsets = ids.offsets.to_numpy()
            return to_list_array(
                np.insert(ids.values.to_numpy(), offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )

        return encode if end_id is None else encode_with_end_token


def encode_in_slices(
    encode: Encoder, texts: pa.Array
) -> Iterator[tuple[int, pa.LargeListArray]]:
    """Encode texts a few megabytes at a time, yielding each slice's start row index and token ids."""
    for start_row, text_slice in iter_slices(texts, SLICE_BYTES, len(texts)):
        yield start_row, encode(text_slice)


def _load_hugging_face_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(texts: pa.Array) -> pa.LargeListArray:
        ids: list[int] = []
        sizes: list[int] = []
        for batch in batched(texts.to_numpy(zero_copy_only=False), 256):
            encodings = tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
            sizes += map(len, encodings)
            for encoding in encodings:
                ids += encoding.ids
        return to_list_array(np.array(ids, np.uint32), sizes_to_offsets(sizes))

    return encode
