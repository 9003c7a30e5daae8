"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram binds its letter vectors by rotating each
according to its position and multiplying them element-wise. A text's profile bundles (sums) its trigram
vectors, and a language's prototype bundles the profiles of its texts. The predicted language is the one
whose prototype has the highest cosine similarity to the text's profile.

Letter vectors are hashes of the code point, so any script works without a stored alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tidemark.errors import InputError
from tidemark.llm import text
from tidemark.llm.arrays import (
    VECTOR_SUMS_SCHEMA,
    collect_sums,
    splitmix64,
    iter_slices,
    sum_vectors_by_key,
)
from tidemark.llm.frames import sanitize_text, with_struct_fields

UNDETERMINED = "und"
# Upper bound that exceeds the number of real languages.
MAX_LANGUAGES = 10_000

_CODE_POINT_BITS = 21
# Number of texts per trigram-counting batch, and number of trigram vectors unpacked in memory at once.
_TEXT_BATCH_SIZE = 64
_TRIGRAM_BATCH_SIZE = 256


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def compute_trigram_weights(
    texts: pa.Array, alphabet: text.Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams as rows of three code points, and a text-by-trigram weight matrix.

    Texts are case-folded and padded with a space, and runs of non-letters collapse to one space. A
    trigram's weight is ``ceil(sqrt(count))``, which limits the influence of heavily repeated words.
    A text with no letters gets all-zero weights.
    """
    characters = text.to_code_points(texts)
    char_classes = alphabet.kinds.take(characters.values)
    in_word = char_classes <= text.MARK
    positions = np.flatnonzero(in_word | np.append(False, in_word[:-1]))
    normalized = np.where(in_word, alphabet.folded.take(characters.values), ord(" "))[
        positions
    ].astype(np.int64)
    normalized = np.concatenate([[ord(" ")], normalized, [ord(" ")]])
    packed = (
        (normalized[:-2] << 2 * _CODE_POINT_BITS)
        | (normalized[1:-1] << _CODE_POINT_BITS)
        | normalized[2:]
    )
    encoded = pa.array(packed).dictionary_encode()
    indices = encoded.indices.to_numpy()
    codes = encoded.dictionary.to_numpy()
    starts = np.searchsorted(positions, characters.starts)
    counts = np.zeros((len(texts), len(codes)), np.float32)
    for row in np.flatnonzero(
        np.minimum.reduceat(char_classes, characters.starts[:-1]) <= text.CAPITAL
    ):
        # Skip the trigram centred on the trailing space, since it spans into the next text.
        counts[row] = np.bincount(
            indices[starts[row] : starts[row + 1] - 1], minlength=len(codes)
        )
    trigrams = (
        codes[:, None] >> np.array([2 * _CODE_POINT_BITS, _CODE_POINT_BITS, 0])
    ) & (2**_CODE_POINT_BITS - 1)
    return trigrams, np.ceil(np.sqrt(counts))


def generate_letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bit-packed pseudorandom vector for each code point. A set bit represents -1."""
    counters = (code_points.astype(np.uint64)[:, None] << np.uint64(32)) | np.arange(
        dimensions // 64, dtype=np.uint64
    )
    return splitmix64(splitmix64(counters)).astype("<u8").view(np.uint8)


def bundle_trigrams(
    trigrams: np.ndarray, weights: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the trigram vectors for each row of ``weights``."""
    code_points, indices = np.unique(trigrams, return_inverse=True)
    vectors = generate_letter_vectors(code_points, dimensions)
    # Multiplying signs is equivalent to XOR on their sign bits.
    sign_bits = (
        np.roll(vectors, 2, 1)[indices[:, 0]]
        ^ np.roll(vectors, 1, 1)[indices[:, 1]]
        ^ vectors[indices[:, 2]]
    )
    negative_sums = np.zeros((len(weights), dimensions), np.float32)
    for start in range(0, len(sign_bits), _TRIGRAM_BATCH_SIZE):
        batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
        negative_sums += weights[:, batch] @ np.unpackbits(
            sign_bits[batch], axis=1
        ).astype(np.float32)
    return weights.sum(1, np.float64, keepdims=True) - 2 * negative_sums


def fit_language_model(documents: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Fit one prototype per ``lang`` from the full ``text`` of its documents, pre-aggregating within partitions.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    if dimensions < 64 or dimensions % 64:
        raise InputError("The dimensions must be a positive multiple of 64")

    def iter_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray]]:
        alphabet = text.Alphabet()
        for batch in batches:
            for offset, texts in iter_slices(batch["text"], max_rows=_TEXT_BATCH_SIZE):
                trigrams, weights = compute_trigram_weights(texts, alphabet)
                languages = batch["lang"].slice(offset, len(texts)).dictionary_encode()
                one_hot = (
                    languages.indices.to_numpy()
                    == np.arange(len(languages.dictionary))[:, None]
                )
                yield from zip(
                    languages.dictionary.to_pylist(),
                    bundle_trigrams(trigrams, one_hot @ weights, dimensions),
                )

    labelled = documents.select(
        col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    ).dropna()
    partial_sums = labelled.mapInArrow(
        lambda batches: sum_vectors_by_key(iter_profiles(batches)), VECTOR_SUMS_SCHEMA
    )
    sums = collect_sums(
        partial_sums, MAX_LANGUAGES, dimensions, "The table of prototypes"
    )
    languages = tuple(
        sorted(language for language, total in sums.items() if total.any())
    )
    prototypes = np.array(
        [sums[language] / np.linalg.norm(sums[language]) for language in languages]
    )
    return LanguageModel(languages, prototypes.reshape(-1, dimensions))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the cosine similarity to that language's prototype, clipped at 0.

    Predictions use the full ``text`` and no other column. Text that is null or has no letters gets ``und``
    with a score of 0, as does all text if the model has no languages. Ties go to the first language in sort order.
    Existing columns with the same names are replaced, and empty input gives empty output.
    """
    labels = [*model.languages, UNDETERMINED]
    prototypes = documents.sparkSession.sparkContext.broadcast(model.prototypes)

    def score_texts(texts: pa.Array, alphabet: text.Alphabet) -> np.ndarray:
        profiles = bundle_trigrams(
            *compute_trigram_weights(texts, alphabet), prototypes.value.shape[1]
        )
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        return np.hstack(
            [
                profiles @ prototypes.value.T / np.maximum(norms, 1),
                np.where(norms, -np.inf, np.inf),
            ]
        )

    @arrow_udf("lang_pred string, lang_score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        alphabet = text.Alphabet()
        for batch in batches:
            similarities = np.concatenate(
                [
                    score_texts(texts, alphabet)
                    for _, texts in iter_slices(batch, max_rows=_TEXT_BATCH_SIZE)
                ]
            )
            predictions = pa.array(labels).take(similarities.argmax(1))
            scores = np.minimum(similarities[:, :-1].max(1, initial=0), 1)
            yield pa.StructArray.from_arrays(
                [predictions, scores], ["lang_pred", "lang_score"]
            )

    return with_struct_fields(documents, predict_language(sanitize_text()))
