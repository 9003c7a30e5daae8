"""Test frequent phrases and collocations against brute-force n-gram counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_tables_equal, get_data_dir, connect_duckdb
from tidemark.errors import InputError
from tidemark.llm import collocations, queries
from tidemark.llm.collocations import (
    PhraseSettings,
    frequent_phrases,
    score_collocations,
    top_collocations,
)

DOCUMENTS_SCHEMA = "doc_id long, lang string, text string"
PHRASES_SCHEMA = "lang string, phrase string, occurrences long, lang_words long"


def reference_frequent_phrases(rows: list[tuple], min_count: int) -> list[tuple]:
    phrase_counts, word_totals = Counter(), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        for clause in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", clause)
            word_totals[lang] += len(words)
            for size in range(1, 6):
                phrase_counts.update(
                    (lang, " ".join(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    return sorted(
        (lang, phrase, n, word_totals[lang])
        for (lang, phrase), n in phrase_counts.items()
        if n >= min_count
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Edge-case texts, duplicate rows, a very long text, and a hot bigram that makes up a third of the corpus."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 7,
        *(generate_text(seed, 60, "ka TO É") for seed in range(150)),
        generate_text(0, 20_000, "ka to"),
    ]
    texts += [
        " ".join(f"of the {rng.randrange(30)}" for _ in range(40)) for _ in range(150)
    ]
    texts += ["a a a a a a a a\ta  a\va a\fa a"] * 9
    rows = [
        (rng.choice([i, None]), rng.choice(["en", "en", "", "und", None]), text)
        for i, text in enumerate(texts)
    ]
    return rows + rows[100:130]


@pytest.mark.parametrize(
    ("shards", "cell_bytes"), [(1, 1 << 24), (3, 1 << 24), (3, 3000), (8, 10_000)]
)
def test_frequent_phrases_match_reference_for_any_sharding(
    spark, corpus, shards, cell_bytes
):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(corpus, DOCUMENTS_SCHEMA),
        "phrase",
        "cell",
        "deal",
        "occurrences",
    )
    phrases_df = frequent_phrases(
        docs_df, PhraseSettings(min_count=7, shards=shards, cell_bytes=cell_bytes)
    )
    assert sorted(phrases_df.collect()) == reference_frequent_phrases(corpus, 7)


def test_hot_bigram_is_split_across_extra_shards(spark, monkeypatch):
    rows = [
        (
            i,
            "en",
            ". ".join(f"of the {i} {word}" for word in generate_text(i, 50).split()),
        )
        for i in range(300)
    ]
    captured_dfs = []
    original_blocks = collocations._blocks
    monkeypatch.setattr(
        collocations,
        "_blocks",
        lambda *args: captured_dfs.append(original_blocks(*args)) or captured_dfs[0],
    )
    frequent_phrases(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        PhraseSettings(shards=2, cell_bytes=10_000),
    )
    cell_sizes = (
        captured_dfs[0]
        .selectExpr("cell", "length(windows) AS size")
        .groupBy("cell")
        .sum("size")
        .collect()
    )
    assert max(size for _, size in cell_sizes) < 25_000 < 300 * 50 * len("of the") / 2


def test_ranking_handles_ties_and_subsumed_phrases(spark):
    counts = {
        "a": 40,
        "b": 20,
        "c": 10,
        "d": 30,
        "a b": 20,
        "b c": 10,
        "a b c": 10,
        "d d": 20,
        "c d": 5,
        "d c": 5,
    }
    phrases_df = spark.createDataFrame(
        [("en", phrase, n, 100) for phrase, n in counts.items()], PHRASES_SCHEMA
    )
    ranked_df = top_collocations(score_collocations(phrases_df), 4).orderBy("rank")
    # "a b c" scores lowest when split after its first word: 1000 * 10 * 100 / (40 * 10). It subsumes every "b c".
    assert ranked_df.select("phrase", "score", "left", "right").collect() == [
        ("a b", 2500, 40, 20),
        ("a b c", 2500, 40, 10),
        ("d d", 2222, 30, 30),
        ("c d", 1666, 10, 30),
    ]
    assert "a b" not in {
        row.phrase
        for row in score_collocations(phrases_df, absorbing_percent=50).collect()
    }


def test_scores_are_exact_beyond_64_bits(spark):
    total_words = 3 * 10**15 + 1
    left_count = 10**15 + 7
    right_count = 10**15 - 3
    pair_count = 10**15 // 3
    counts = [
        ("en", "a", left_count, total_words),
        ("en", "b", right_count, total_words),
        ("en", "a b", pair_count, total_words),
    ]
    (row,) = score_collocations(spark.createDataFrame(counts, PHRASES_SCHEMA)).collect()
    assert (
        row.score
        == 1000 * pair_count * total_words // (left_count * right_count)
        == 999
    )


def test_input_without_words_returns_no_phrases(spark):
    for rows in ([], [(None, None, None), (1, "en", " . ")]):
        phrases_df = frequent_phrases(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA), PhraseSettings(min_count=1)
        )
        assert top_collocations(score_collocations(phrases_df), 5).collect() == []
    with pytest.raises(InputError):
        PhraseSettings(max_words=1)


def test_ranked_collocations_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(queries.RANKED_COLLOCATIONS_SQL).to_arrow_table()
    assert len(expected) > 50
    assert_tables_equal(queries.ranked_collocations(spark, data_dir), expected)
