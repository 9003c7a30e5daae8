"""Test the quality classifier and language identification on held-out data and against reference implementations."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, pairwise_auc
from tidemark.llm import language, quality, queries
from tidemark.llm.text import Alphabet
from tidemark.sources.tables import read_table

LABELS_SCHEMA = "doc_id long, quality int"
SYLLABLES = {
    "aa": "ka to mi ra ne so",
    "bb": "sch ü ber ung ei pf",
    "cc": "жи ву ло да ст не",
}


@pytest.fixture(scope="module")
def alphabet() -> Alphabet:
    return Alphabet()


def test_text_statistics_match_known_values(alphabet):
    empty_stats, text_stats = quality.compute_text_statistics(
        pa.array(["", "Ab ab ab 12.\nAb ab ab 12.\n$"]), alphabet
    )
    size_stats = [math.log(9), 1 / 3, math.log(3), math.log1p(8 / 3)]
    char_ratios = [2 / 12, 4 / 27, 2 / 27, 1 / 27]
    assert text_stats == pytest.approx(
        [*size_stats, *char_ratios, 5 / 8, 4 / 8, 2 / 6, 1 / 3]
    )
    assert empty_stats.tolist() == [0, 1, *[0] * 10]


def test_isotonic_fit_matches_minimax_formula():
    rng = np.random.default_rng(0)
    values = rng.random(25)
    weights = rng.integers(1, 9, 25)
    expected = [
        max(
            min(
                np.average(values[low:high], weights=weights[low:high])
                for high in range(i + 1, 26)
            )
            for low in range(i + 1)
        )
        for i in range(25)
    ]
    assert quality.isotonic_fit(values, weights) == pytest.approx(expected)


def test_distributed_fit_matches_closed_form_ridge_regression(spark, alphabet):
    texts = [
        (
            generate_text(seed, 60 + seed)
            if seed % 3
            else generate_text(seed, 60).upper().replace(" ", "!! ")
        )
        for seed in range(90)
    ]
    targets = [int(seed % 3 > 0) for seed in range(90)]
    labels_df = spark.createDataFrame(
        [*enumerate(targets), (1, 1), (2, None), (None, 1), (4, 7), (999, 0)],
        LABELS_SCHEMA,
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts), "statistics", "target", "quality", "fold"
    ).repartition(5)
    model = quality.fit_quality_model(docs_df, labels_df, penalty=0.1)
    statistics = quality.compute_text_statistics(pa.array(texts), alphabet)
    features = model.features(statistics)
    assert model.weights == pytest.approx(
        np.linalg.solve(features.T @ features + 0.1 * np.eye(385), features.T @ targets)
    )
    standardized = (statistics - model.features.centre) / model.features.scale
    kernel = np.exp(
        -((standardized[:, None] - standardized) ** 2).sum(2) / (2 * 3.0**2)
    )
    assert np.abs(features[:, :-1] @ features[:, :-1].T - kernel).mean() < 0.06

    eval_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 150_000),
        generate_text(500, 90),
        generate_text(500, 90),
        generate_text(501, 60).upper().replace(" ", "!! "),
    ]
    scored_df = quality.score_quality(
        with_conflicting_columns(
            documents(spark, eval_texts, [None] * len(eval_texts)), "quality_score"
        ),
        model,
    )
    scores = [row.quality_score for row in scored_df.collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert (
        scores[-3] == pytest.approx(scores[-2]) and scores[-2] > 0.9 > 0.1 > scores[-1]
    )


def test_quality_score_defaults_to_half_without_labels(spark):
    model = quality.fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert {
        row.quality_score
        for row in quality.score_quality(
            documents(spark, EDGE_CASE_TEXTS), model
        ).collect()
    } == {0.5}
    assert quality.score_quality(documents(spark, []), model).collect() == []


def test_quality_is_accurate_on_held_out_documents_without_label_leakage(
    spark, tmp_path
):
    data_dir = get_data_dir("sf0.01")
    labels_df = read_table(spark, data_dir, "labels")
    scores = collect_by_doc_id(queries.quality_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out = [
        (row.quality, scores[row.doc_id])
        for row in labels_df.collect()
        if scores[row.doc_id].held_out
    ]
    assert (
        pairwise_auc(
            [label for label, _ in held_out], [row.score for _, row in held_out]
        )
        > 0.98
    )
    assert np.mean([label == row.predicted for label, row in held_out]) > 0.97

    flipped_quality = when(
        col("doc_id").isin([row.doc_id for _, row in held_out]), 1 - col("quality")
    ).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, data_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for row in queries.quality_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(scores[row.doc_id].score, abs=1e-6)


def test_trigram_profiles_match_reference_implementation(alphabet):
    texts = ["", "  The cat, THE cat!\nthe ", "12 ?", "a", "Жук und Ähre"]

    def rotate_letter_vector(letter: str, rotations: int) -> np.ndarray:
        return np.roll(
            1
            - 2
            * np.unpackbits(
                language.generate_letter_vectors(np.array([ord(letter)]), 128)
            ).astype(int),
            8 * rotations,
        )

    profiles = language.bundle_trigrams(
        *language.compute_trigram_weights(pa.array(texts), alphabet), 128
    )
    for text, profile in zip(texts, profiles):
        letters = " ".join(["", *re.findall(r"[^\W\d]+", text.lower()), ""])
        counts = Counter(zip(letters, letters[1:], letters[2:]))
        terms = (
            math.ceil(n**0.5)
            * rotate_letter_vector(a, 2)
            * rotate_letter_vector(b, 1)
            * rotate_letter_vector(c, 0)
            for (a, b, c), n in counts.items()
        )
        assert profile.tolist() == sum(terms, np.zeros(128)).tolist()


def test_language_identification_handles_edge_cases(spark):
    training_rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(4)
    ]
    training_rows += [(text, "ab") for text, lang in training_rows if lang == "aa"] + [
        (None, "aa"),
        ("123", "dd"),
        ("qqq www", None),
    ]
    model = language.fit_language_model(
        spark.createDataFrame(training_rows, "text string, lang string")
    )
    assert model.languages == ("aa", "ab", "bb", "cc")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(9, 150_000, SYLLABLES["cc"]),
        *[generate_text(9, 6, SYLLABLES[lang]) for lang in ("aa", "bb", "bb")],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "lang", "lang_pred", "lang_score"
    )
    predictions = language.identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in predictions[-4:]] == ["cc", "aa", "bb", "bb"]
    for row in predictions:
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, row.text or ""))
        ) and row.lang == "clutter"
        assert 0 <= row.lang_score <= (row.lang_pred != "und")
    assert language.identify_languages(docs_df.limit(0), model).collect() == []
    untrained_result_df = language.identify_languages(
        docs_df, language.fit_language_model(docs_df.limit(0))
    )
    assert set(untrained_result_df.select("lang_pred", "lang_score").collect()) == {
        ("und", 0)
    }


def test_language_identification_is_accurate_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    rows = (
        queries.predicted_languages(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
