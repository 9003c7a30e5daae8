"""Document quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), so training needs
only the normal equations, which are accumulated per partition. Aggregating them by fold gives each
labelled document an out-of-fold score, and the calibration is fitted to those scores. All labelled
documents are used, and the data collected to the driver does not grow with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    floor,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from tidemark.llm import text
from tidemark.llm.arrays import (
    VECTOR_SUMS_SCHEMA,
    collect_sums,
    iter_slices,
    sum_vectors_by_key,
)
from tidemark.llm.frames import select_texts_with_id, sanitize_text
from tidemark.runtime import materialize

TEXT_STATISTICS = (
    "log_words",
    "shortness",
    "log_word_length",
    "log_line_length",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
)
# Z-scores are clipped to this magnitude to keep outliers close to the training distribution.
MAX_DEVIATIONS = 5.0
# Number of calibration bins for ridge scores in [0, 1]. The same number again covers scores outside that range.
SCORE_STEPS = 500


def compute_text_statistics(texts: pa.Array, alphabet: text.Alphabet) -> np.ndarray:
    """Return a matrix with one row of ``TEXT_STATISTICS`` per text."""
    characters = text.to_code_points(texts)
    bin_indices = characters.owners * len(text.KINDS) + alphabet.kinds.take(
        characters.values
    )
    char_counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(text.KINDS))
        .reshape(len(texts), -1)
        .T
    )
    words = alphabet.words(characters)
    lines = alphabet.lines(characters)
    shingles = text.hash_shingles(words, 3)
    vocabulary, word_counts = text.count_unique_values(words)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, vocabulary.owners, word_counts - 1)
    row_ids = words.owners
    doubled_word_rows = row_ids[1:][
        (words.values[1:] == words.values[:-1]) & (row_ids[1:] == row_ids[:-1])
    ]

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def duplicate_ratio(hashes: text.RaggedArray) -> np.ndarray:
        return safe_divide(
            hashes.sizes - text.count_unique_values(hashes)[0].sizes, hashes.sizes
        )

    return np.column_stack(
        [
            np.log1p(words.sizes),
            1 / np.sqrt(1 + words.sizes),
            np.log1p(safe_divide(char_counts[: text.DIGIT + 1].sum(0), words.sizes)),
            np.log1p(safe_divide(words.sizes, lines.sizes)),
            safe_divide(
                char_counts[text.CAPITAL],
                char_counts[text.CAPITAL] + char_counts[text.LETTER],
            ),
            *(
                safe_divide(char_counts[kind], characters.sizes - 1)
                for kind in (text.DIGIT, text.PUNCTUATION, text.SYMBOL)
            ),
            safe_divide(max_repeats, words.sizes),
            safe_divide(
                np.bincount(doubled_word_rows, minlength=len(texts)), words.sizes
            ),
            duplicate_ratio(shingles),
            duplicate_ratio(lines),
        ]
    )


def text_statistics_column(texts: Column) -> Column:
    """Return an array column of ``TEXT_STATISTICS`` computed over the full text, which must not be null."""

    @arrow_udf("array<double>")
    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        alphabet = text.Alphabet()
        for batch in batches:
            values = np.concatenate(
                [
                    compute_text_statistics(chunk, alphabet)
                    for _, chunk in iter_slices(batch)
                ]
            )
            yield pa.FixedSizeListArray.from_arrays(
                values.ravel(), len(TEXT_STATISTICS)
            ).cast(pa.list_(pa.float64()))

    return compute_statistics(texts)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the features for each row, with a trailing intercept column of ones."""
        z_scores = np.clip(
            (statistics - self.centre) / self.scale, -MAX_DEVIATIONS, MAX_DEVIATIONS
        )
        features = np.cos(z_scores @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 3.0,
    penalty: float = 0.01,
    n_folds: int = 5,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on the documents labelled 0 or 1 in ``labels`` (``doc_id, quality``).

    ``bandwidth`` is the kernel width in standard deviations. Null and non-binary labels are ignored, and
    multiple labels for a document are averaged. With no labels, the model scores every text 0.5.
    """
    targets = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    statistics_df = select_texts_with_id(documents).select(
        "doc_id", text_statistics_column(col("text")).alias("statistics")
    )
    fold = pmod(xxhash64("doc_id", lit(seed)), lit(n_folds)).alias("fold")
    train_df = materialize(
        statistics_df.join(targets, "doc_id").select(fold, "statistics", "target")
    )

    features = _sample_fourier_features(train_df, n_features, bandwidth, seed)
    equations = _build_normal_equations(train_df, features, n_folds)
    out_of_fold_weights = np.array(
        [
            _solve_ridge(equations.sum(0) - fold_equations, penalty)
            for fold_equations in equations
        ]
    )
    return QualityModel(
        features,
        _solve_ridge(equations.sum(0), penalty),
        *_calibrate(train_df, features, out_of_fold_weights),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the predicted probability of label 1 based only on the full ``text``.

    Null and empty texts are scored as texts with no words, and identical texts get identical scores.
    An existing ``quality_score`` column is overwritten. Empty input gives empty output.
    """

    @arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        alphabet = text.Alphabet()
        for batch in batches:
            yield pa.array(
                np.concatenate(
                    [
                        model.predict(compute_text_statistics(chunk, alphabet))
                        for _, chunk in iter_slices(batch)
                    ]
                )
            )

    return documents.withColumn("quality_score", predict(sanitize_text()))


def isotonic_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the closest non-decreasing sequence, using the pool adjacent violators algorithm (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights):
        size = 1
        while pools and pools[-1][0] >= mean:
            last_mean, last_weight, last_size = pools.pop()
            mean = (mean * weight + last_mean * last_weight) / (weight + last_weight)
            weight, size = weight + last_weight, size + last_size
        pools.append((mean, weight, size))
    return np.repeat([mean for mean, _, _ in pools], [size for _, _, size in pools])


def _to_statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(TEXT_STATISTICS))


def _sample_fourier_features(
    train_df: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    columns = [col("statistics")[i] for i in range(len(TEXT_STATISTICS))]
    moments = train_df.agg(
        array(*map(avg, columns)), array(*map(stddev_pop, columns))
    ).first()
    mean, stddev = np.nan_to_num(np.array(moments, np.float64))
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(0, 1 / bandwidth, (len(TEXT_STATISTICS), n_features))
    # Floor the scale so that a ratio with low training variance can't turn a few digits into a large distance.
    return FourierFeatures(
        mean,
        np.maximum(stddev, 0.05),
        frequencies,
        rng.uniform(0, 2 * np.pi, n_features),
    )


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures, n_folds: int
) -> np.ndarray:
    """Return the augmented matrix ``[Z'Z | Z'y]`` for each fold."""

    def compute_fold_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray]]:
        for batch in batches:
            rows = np.column_stack(
                [features(_to_statistics_matrix(batch)), batch["target"].to_numpy()]
            )
            for fold in range(n_folds):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                yield str(fold), fold_rows[:, :-1].T @ fold_rows

    size = len(features.phases) + 1
    partial_sums = train_df.mapInArrow(
        lambda batches: sum_vectors_by_key(compute_fold_products(batches)),
        VECTOR_SUMS_SCHEMA,
    )
    sums = collect_sums(
        partial_sums, n_folds, size * (size + 1), "The table of normal equations"
    )
    return np.array(
        [
            sums.get(str(fold), np.zeros(size * (size + 1))).reshape(size, -1)
            for fold in range(n_folds)
        ]
    )


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    train_df: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.einsum(
                "ij,ij->i",
                features(_to_statistics_matrix(batch)),
                out_of_fold_weights[batch["fold"].to_numpy()],
            )
            yield pa.record_batch(
                {"score": np.clip(scores, -0.5, 1.5), "target": batch["target"]}
            )

    scored = train_df.mapInArrow(score_batches, "score double, target double")
    bins = scored.groupBy(floor(col("score") * SCORE_STEPS)).agg(
        avg("score"), avg("target"), count("*")
    )
    _, knots, positive_rates, counts = np.array(
        sorted(bins.collect()) or [(0, 0, 0.5, 1)], np.float64
    ).T
    return knots, np.clip(isotonic_fit(positive_rates, counts), 0, 1)
