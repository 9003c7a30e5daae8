"""Test the vector bin packing heuristic against a reference implementation, and round-trip whole documents."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir
from tidemark.llm import packing, queries
from tidemark.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    build_conversation_examples,
    chunk_documents,
    bin_pack_pool,
    pack_examples,
)
from tidemark.llm.tokenizing import HuggingFaceTokenizer, resolve_tokenizer_path
from tidemark.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
EXAMPLES_SCHEMA = "id long, length long, loss_tokens long"
TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


@pytest.fixture(scope="module")
def tokenizer(spark) -> HuggingFaceTokenizer:
    return HuggingFaceTokenizer(spark, resolve_tokenizer_path(VOCABULARY_FILE))


def collect_validated_sequences(rows, limits: SequenceLimits) -> dict:
    """Group packed rows by sequence ID, asserting that each sequence is contiguous and within all limits."""
    sequences = defaultdict(list)
    for row in sorted(
        (row for row in rows if row.sequence_id is not None),
        key=lambda row: (row.offset, row.length),
    ):
        sequences[row.sequence_id].append(row)
    for segments in sequences.values():
        *offsets, total = accumulate((row.length for row in segments), initial=0)
        assert (
            [row.offset for row in segments] == offsets
            and total <= limits.tokens
            and len(segments) <= limits.segments
        )
        assert (
            sum(getattr(row, "loss_tokens", 0) for row in segments)
            <= limits.loss_tokens
        )
    return sequences


def test_bin_packing_greedily_selects_largest_dot_product():
    rng, capacity = random.Random(0), (64, 4, 32)
    demands = [
        (length, 1, rng.randint(0, min(length, 32)))
        for length in rng.choices(range(1, 50), k=150)
    ]
    expected, bin_id = {}, 0
    while len(expected) < len(demands):
        remaining = capacity
        while candidates := [
            i
            for i, demand in enumerate(demands)
            if i not in expected and min(np.subtract(remaining, demand)) >= 0
        ]:
            dot_products = {
                i: sum(
                    Fraction(d * r, c * c)
                    for d, r, c in zip(demands[i], remaining, capacity)
                )
                for i in candidates
            }
            _, _, best = min(
                (-product, demands[i], i) for i, product in dot_products.items()
            )
            expected[best] = (bin_id, capacity[0] - remaining[0])
            remaining = tuple(
                available - demand
                for available, demand in zip(remaining, demands[best])
            )
        bin_id += 1
    lengths, _, loss_tokens = np.array(demands).T
    assert (
        dict(
            enumerate(
                zip(*bin_pack_pool(lengths, loss_tokens, SequenceLimits(*capacity)))
            )
        )
        == expected
    )


def test_packs_every_token_of_edge_case_documents_exactly_once(
    spark, tokenizer, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    limits = SequenceLimits(100, 5, 100)
    docs_df = with_conflicting_columns(documents(spark, texts), "length", "start")
    packed_df = pack_examples(
        chunk_documents(docs_df, tokenizer, 1, limits),
        ["doc_id", "start"],
        limits,
        pool_size=500,
    )
    packed_rows = packed_df.collect()
    collect_validated_sequences(packed_rows, limits)
    assembled = assemble_sequences(packed_df, limits, pad_id=9).collect()
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assembled
    }
    for row in assembled:
        used_tokens = sum(row.segment_lengths)
        assert tokens_by_sequence[row.sequence_id][used_tokens:] == [9] * (
            0 if used_tokens.bit_count() == 1 else 100 - used_tokens
        )
    reconstructed = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.start):
        assert row.start == len(reconstructed[row.doc_id])
        reconstructed[row.doc_id] += tokens_by_sequence[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == {
        doc_id: [*library_ids(VOCABULARY_FILE, text), 1]
        for doc_id, text in enumerate(texts)
    }


def test_packing_handles_duplicate_oversized_and_null_examples(spark):
    limits = SequenceLimits(10, 3, 6)
    edge_case_rows = [(7, 3, 1)] * 200 + [
        (None, 4, 4),
        (1, 11, 0),
        (2, 8, 7),
        (3, None, None),
    ]
    examples_df = with_conflicting_columns(
        spark.createDataFrame(edge_case_rows, EXAMPLES_SCHEMA),
        "sequence_id",
        "offset",
        "pool",
        "example",
    )
    packed_rows = (
        pack_examples(examples_df, ["id"], limits, pool_size=16)
        .fillna(0, ["length", "loss_tokens"])
        .collect()
    )
    assert len(packed_rows) == len(edge_case_rows) and {
        row.pool for row in packed_rows
    } == {"clutter"}
    assert sorted(row.id for row in packed_rows if row.sequence_id is None) == [1, 2]
    assert len(collect_validated_sequences(packed_rows, limits)) < 80
    assert (
        pack_examples(
            spark.createDataFrame([], EXAMPLES_SCHEMA), ["id"], limits
        ).collect()
        == []
    )


def test_packing_is_independent_of_partitioning(spark):
    examples_df = spark.createDataFrame(
        [(i, 1 + i * 7 % 30, i % 5) for i in range(400)], EXAMPLES_SCHEMA
    )
    single_partition_df, multi_partition_df = (
        pack_examples(
            examples_df.repartition(num_partitions),
            ["id"],
            SequenceLimits(64, 8, 12),
            100,
        )
        for num_partitions in (1, 7)
    )
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())


def test_conversation_packing_keeps_loss_masks_and_respects_loss_token_limit(
    spark, tokenizer, library_ids
):
    # Synthetic chat turns.
    turns = [
        (1, 1, "assistant", "d e"),
        (1, 0, "user", "a b c"),
        (2, 0, "assistant", "f g"),
        (2, None, None, None),
    ]
    turns_df = spark.createDataFrame(turns, TURNS_SCHEMA)
    examples_df = build_conversation_examples(
        turns_df, tokenizer, 1, SequenceLimits(12)
    )
    assert sorted(examples_df.select("conv_id", "length", "loss_tokens").collect()) == [
        (1, 7, 3),
        (2, 4, 3),
    ]
    strict_limits = SequenceLimits(12, 4, 5)
    relaxed_limits = SequenceLimits(12, 4, 6)
    assert (
        len(
            collect_validated_sequences(
                pack_examples(examples_df, ["conv_id"], strict_limits).collect(),
                strict_limits,
            )
        )
        == 2
    )

    (sequence,) = assemble_sequences(
        pack_examples(examples_df, ["conv_id"], relaxed_limits), relaxed_limits
    ).collect()
    expected = [
        token
        for text in ("a b c", "d e", "", "f g")
        for token in (*library_ids(VOCABULARY_FILE, text), 1)
    ]
    assert (
        sequence.segment_lengths,
        np.frombuffer(sequence.token_ids, "<u4").tolist(),
    ) == ([7, 4], [*expected, 0])
    assert list(sequence.loss_mask) == [0, 0, 0, 0, 1, 1, 1, 0, 1, 1, 1, 0]


def test_long_conversations_split_at_turn_boundaries_without_dropping_tokens(
    strained, tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr(packing, "SEQUENCES_PER_STRETCH", 20)
    # Synthetic chat turns. The first conversation's turns have 4, 4, 3, 8 and 13 tokens.
    roles = ("user", "assistant")
    limits = SequenceLimits(10, 4, 6)
    turns = [
        (1, n, roles[n % 2], " ".join("a" * num_words))
        for n, num_words in enumerate((3, 3, 2, 7, 12))
    ]
    turns += [
        *((2, n, roles[n % 2], generate_text(n, n % 9)) for n in range(300)),
        *[(None, None, None, None)] * 30,
    ]
    turns_df = with_conflicting_columns(
        strained.createDataFrame(turns[::-1], TURNS_SCHEMA), "ids", "start", "end"
    )
    examples = (
        build_conversation_examples(turns_df, tokenizer, 1, limits)
        .orderBy("start")
        .collect()
    )
    first_conv_chunks = [row[1:4] for row in examples if row.conv_id == 1]
    assert first_conv_chunks == [
        (0, 8, 4),
        (8, 9, 6),
        (17, 2, 2),
        (19, 10, 0),
        (29, 3, 0),
    ]
    expected = defaultdict(list)
    reconstructed = defaultdict(list)
    for conv_id, _, role, text in turns:
        expected[conv_id] += [
            (token, role == "assistant")
            for token in (*library_ids(VOCABULARY_FILE, text), 1)
        ]
    for row in examples:
        assert (
            row.start == len(reconstructed[row.conv_id])
            and row.length <= 10
            and sum(row.loss_mask) <= 6
        )
        reconstructed[row.conv_id] += zip(
            np.frombuffer(row.token_ids, "<u4").tolist(), row.loss_mask
        )
    assert reconstructed == expected
    empty_df = build_conversation_examples(turns_df.limit(0), tokenizer, 1, limits)
    assert (
        assemble_sequences(
            pack_examples(empty_df, ["conv_id"], limits), limits
        ).collect()
        == []
    )


def test_packed_conversations_query_emits_each_token_once_with_its_mask(
    spark, library_ids
):
    data_dir = get_data_dir("sf0.01")
    limits = queries.CHAT_LIMITS
    unmatched_counts = Counter()
    for turn in read_table(spark, data_dir, "conversations").collect():
        unmatched_counts.update(
            (token, turn.role == "assistant")
            for token in (*library_ids(VOCABULARY_FILE, turn.text), 1)
        )
    for row in queries.packed_conversations(spark, data_dir).collect():
        used_tokens = sum(row.segment_lengths)
        assert (
            used_tokens <= limits.tokens and len(row.segment_lengths) <= limits.segments
        )
        assert (
            sum(row.loss_mask[:used_tokens]) == sum(row.loss_mask) <= limits.loss_tokens
        )
        unmatched_counts.subtract(
            zip(
                np.frombuffer(row.token_ids, "<u4")[:used_tokens].tolist(),
                row.loss_mask,
            )
        )
    assert set(unmatched_counts.values()) == {0}


def test_packed_pieces_query_has_high_utilization_and_valid_checksums(
    spark, library_ids
):
    data_dir = get_data_dir("sf0.001")
    tokens_by_doc = {
        row.doc_id: [*library_ids(VOCABULARY_FILE, row.text), 1]
        for row in read_table(spark, data_dir, "documents").collect()
    }
    chunks = queries.packed_pieces(spark, data_dir).collect()
    for row in chunks:
        assert row.ids_crc32 == zlib.crc32(
            np.array(
                tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
            )
        )
        assert row.doc_tokens == len(tokens_by_doc[row.doc_id])
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert (
        sum(row.length for row in chunks)
        == total_tokens
        > 0.97 * 2048 * len(collect_validated_sequences(chunks, SequenceLimits()))
    )
