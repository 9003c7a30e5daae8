"""Test per-word encoding and the rank-queue BPE encoder against full-text encoding by the reference libraries."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, get_physical_plan
from tidemark.errors import InputError
from tidemark.llm import queries, tokenizing
from tidemark.llm.bpe import (
    SPLIT_PATTERN,
    BytePairVocabulary,
    RankQueue,
    decode_ids,
    encode_texts,
    read_ranks,
)
from tidemark.llm.tokenizing import (
    HuggingFaceTokenizer,
    serialize_token_ids,
    resolve_tokenizer_path,
)
from tidemark.sources.tables import read_table

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\r'stlaZ09.,!\"é́  \x85\x1cΣ我—", max_size=30)
TEXT_LIST_STRATEGY = st.lists(
    EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x52F), max_size=30),
    max_size=6,
)


def make_tiktoken_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def vocabulary(spark, ranks) -> BytePairVocabulary:
    return BytePairVocabulary(spark, ranks)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(
    spark, library_ids, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2000)
    tokenizer = HuggingFaceTokenizer(spark, resolve_tokenizer_path(name))
    assert tokenizer.by_word
    encode = tokenizer.open(end_id=7)

    @settings(max_examples=500, deadline=None, database=None)
    @given(TEXT_LIST_STRATEGY)
    def check(texts):
        assert encode(pa.array(texts, pa.string())).to_pylist() == [
            [*library_ids(name, text), 7] for text in texts
        ]

    check()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    reference = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    reference.save(str(tmp_path / "tokenizer.json"))
    tokenizer = HuggingFaceTokenizer(spark, str(tmp_path / "tokenizer.json"))
    assert not tokenizer.by_word
    assert tokenizer.open()(pa.array(["One, two.\nThree"])).to_pylist() == [
        reference.encode("One, two.\nThree").ids
    ]


def test_rank_queue_pops_in_ascending_order():
    queue = RankQueue(300_000)
    expected_ranks = [0, 63, 64, 4095, 4096, 262_144, 299_999]
    for rank in [*reversed(expected_ranks), 64]:
        queue.push(rank, np.array([rank]))
    popped = [queue.pop() for _ in expected_ranks]
    assert (
        [rank for rank, _ in popped] == expected_ranks
        and len(popped[2][1]) == 2
        and not queue
    )


def test_token_ids_match_tiktoken_and_decode_to_original_text(vocabulary, ranks):
    reference_encode = make_tiktoken_encoder(ranks)
    encode = vocabulary.encoder()
    codec = vocabulary.codec()

    @settings(max_examples=200, deadline=None, database=None)
    @given(TEXT_LIST_STRATEGY)
    def check(texts):
        token_ids = encode(pa.array(texts, pa.string()))
        assert token_ids.to_pylist() == list(map(reference_encode, texts))
        assert codec.decode(serialize_token_ids(token_ids)).to_pylist() == [
            text.encode() for text in texts
        ]

    check()


def test_encodes_very_long_pre_tokens(vocabulary, ranks):
    letters = "".join(random.Random(1).choices("etaoinshré", k=20_000))
    texts = [
        "a" * 20_001,
        "ab" * 9000,
        letters,
        "=" * 10_007,
        " " * 5000 + "x",
        "7" * 9001,
    ]
    codec = vocabulary.codec()
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )
    long_text = letters * 100
    assert codec.decode(
        serialize_token_ids(codec.encode(pa.array([long_text])))
    ).to_pylist() == [long_text.encode()]


@pytest.mark.parametrize("seed", range(8))
def test_merges_match_tiktoken_for_arbitrary_rank_order(spark, seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in itertools.product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 45)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("ab ", [9, 5, 1], k=rng.randrange(60))) for _ in range(100)
    ]
    actual = BytePairVocabulary(spark, ranks, r"\S+|\s").encoder()(pa.array(texts))
    assert actual.to_pylist() == list(
        map(make_tiktoken_encoder(ranks, r"\S+|\s"), texts)
    )


def test_edge_cases_round_trip_without_shuffle(spark, vocabulary, ranks):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000), "again", "again"]
    df = with_conflicting_columns(
        documents(spark, texts, [None, *range(len(texts) - 3), 99, 99]),
        "token_ids",
        "decoded",
    )
    result_df = decode_ids(encode_texts(df, vocabulary), vocabulary)
    rows = result_df.collect()
    reference_encode = make_tiktoken_encoder(ranks)
    assert [row.text for row in rows] == texts and "Exchange" not in get_physical_plan(
        result_df
    )
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference_encode(
            row.text or ""
        )
        assert row.decoded == (row.text or "").encode() and row["a.b"] == "clutter"
    assert encode_texts(documents(spark, []), vocabulary).collect() == []


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark, vocabulary):
    with pytest.raises(InputError, match="not in the vocabulary"):
        vocabulary.codec().decode(pa.array([(60_000).to_bytes(4, "little")]))
    with pytest.raises(InputError, match="256 bytes"):
        BytePairVocabulary(spark, {b"a": 0})


def test_round_trip_query_digests_match_tiktoken(spark, ranks):
    data_dir = get_data_dir("sf0.001")
    reference_encode = make_tiktoken_encoder(ranks)
    expected = []
    for row in read_table(spark, data_dir, "documents").collect():
        token_ids = np.array(reference_encode(row.text), "<u4")
        expected.append(
            (
                row.doc_id,
                len(token_ids),
                *(
                    hashlib.sha256(data).hexdigest()
                    for data in (token_ids, row.text.encode())
                ),
            )
        )
    assert sorted(queries.byte_pair_round_trip(spark, data_dir).collect()) == sorted(
        expected
    )
