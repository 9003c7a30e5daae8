"""Test token counts against a naive BPE implementation and the sentencepiece library."""

from __future__ import annotations

import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, get_physical_plan
from tidemark.llm import queries, token_counts
from tidemark.llm.token_counts import (
    SentencePieceModel,
    TokenCounter,
    count_merges,
    count_tokens,
)
from tidemark.llm.tokenizing import resolve_tokenizer_path
from tidemark.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\r",
    "\n",
    "\t",
    ");",
    "{",
    "the",
    "ing",
    "a",
    "==",
    "--",
    "é",
    "”",
    "我",
    "😀",
    "<s>",
]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(MODEL_FILE))


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(Path(resolve_tokenizer_path(MODEL_FILE)).read_bytes())


def test_heap_merge_count_matches_naive_bpe():
    rng = random.Random(0)
    for _ in range(300):
        pieces = [
            "".join(letters)
            for size in (2, 3, 4)
            for letters in product("ab", repeat=size)
        ]
        ranks = {piece: rng.randrange(6) for piece in rng.sample(pieces, 14)}
        text = "".join(rng.choices("ab", k=rng.randrange(30)))
        tokens = list(text)
        while pairs := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(zip(tokens, tokens[1:]))
            if a + b in ranks
        ]:
            _, pos = min(pairs)
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
        assert len(text) - count_merges(text, ranks) == len(tokens)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
            "".join
        ),
        max_size=4,
    )
)
def test_counts_match_sentencepiece_for_arbitrary_texts(library, counter, texts):
    assert counter(pa.array(texts, pa.string())).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_full_cache_does_not_affect_counts(library, counter, monkeypatch):
    monkeypatch.setattr(token_counts, "MEMORY_BYTES", 20_000)
    for text in (generate_text(seed, 500) for seed in range(20)):
        assert counter(pa.array([text])).tolist() == [len(library.encode(text))]


def test_count_tokens_handles_edge_cases_and_preserves_columns(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
        " " * 70_001,
        "the" * 100_000,
    ]
    df = with_conflicting_columns(
        documents(spark, texts, [None, *[7] * (len(texts) - 1)]), "n_tokens"
    )
    model = SentencePieceModel(spark, resolve_tokenizer_path(MODEL_FILE))
    counts_df = count_tokens(df, model)
    assert "Exchange" not in get_physical_plan(counts_df)
    actual = [(row.text, row.n_tokens, row["a.b"]) for row in counts_df.collect()]
    assert actual == [
        (text, len(library.encode(text or "")), "clutter") for text in texts
    ]
    assert count_tokens(documents(spark, []), model).collect() == []


def test_query_matches_sentencepiece(spark, library):
    data_dir, expected = get_data_dir("sf0.01"), []
    for row in read_table(spark, data_dir, "documents").collect():
        n_tokens = len(library.encode(row.text or ""))
        expected.append(
            (row.doc_id, len((row.text or "").encode()), n_tokens, n_tokens > 4096)
        )
    assert sorted(queries.token_counts(spark, data_dir).collect()) == sorted(expected)
    assert {over_limit for *_, over_limit in expected} == {False, True}
