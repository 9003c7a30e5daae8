"""Test SimHash against a pure-Python reference, and block-table lookup against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_tokenize,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tidemark.llm.simhash import (
    count_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_pairs,
)

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words, votes = reference_tokenize(text), [0] * 64
    for start in range(max(1, len(words) - 4)):
        shingle_hash = 42
        for word in words[start : start + 5]:
            shingle_hash = xxhash.xxh64_intdigest(word.encode(), shingle_hash)
        weight = len("".join(words[start : start + 5]).encode())
        votes = [
            vote + (weight if shingle_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


@pytest.fixture(scope="module")
def crowded() -> list[int]:
    """Fingerprints clustered around a few centres. A third of them are exact duplicates of one centre."""
    rng = random.Random(0)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    perturbed = [
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(300)
    ]
    return list(map(to_signed_int64, perturbed + centres[-1:] * 150))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "aa bb cc dd ee ff",
        generate_text(0, 20_000),
        generate_text(1, 300),
        replace_random_words(generate_text(1, 300), 0, 1),
        generate_text(2, 300),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*texts, texts[-1], "no id"],
            [*range(len(texts)), len(texts) - 1, None],
        ),
        "words",
        "hash",
    )
    fingerprints_df = compute_fingerprints(docs_df)
    fingerprints = dict(fingerprints_df.collect())
    assert fingerprints == {
        None: reference_fingerprint("no id"),
        **dict(enumerate(map(reference_fingerprint, texts))),
    }
    original, near_duplicate, unrelated = (
        fingerprints[len(texts) - offset] for offset in (3, 2, 1)
    )
    assert fingerprints[0] == 0 and distance(
        original, near_duplicate
    ) < 10 < 20 < distance(original, unrelated)
    plan = get_physical_plan(fingerprints_df)
    assert (
        not re.search("EvalPython|Arrow", plan)
        and compute_fingerprints(documents(spark, [])).collect() == []
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "rows_per_salt"),
    [(3, 6, 1000), (3, 4, 10), (5, 7, 25), (0, 1, 10)],
)
def test_finds_each_pair_within_hamming_radius_exactly_once(
    spark, crowded, radius, blocks, rows_per_salt
):
    fingerprints_df = with_conflicting_columns(
        spark.createDataFrame([*enumerate(crowded), (999, None)], FINGERPRINTS_SCHEMA),
        "mask",
        "bucket",
        "other",
    )
    all_pairs = [
        (left, right, distance(left, right))
        for left, right in combinations(sorted(set(crowded)), 2)
    ]
    pairs_df = find_near_duplicate_pairs(fingerprints_df, radius, blocks, rows_per_salt)
    assert sorted(pairs_df.collect()) == [
        pair for pair in all_pairs if pair[2] <= radius
    ]


def test_near_duplicate_counts_include_exact_duplicates(spark, crowded):
    fingerprints_df = spark.createDataFrame(
        list(enumerate(crowded)), FINGERPRINTS_SCHEMA
    )
    expected = {
        doc_id: sum(distance(fingerprint, other) <= 3 for other in crowded) - 1
        for doc_id, fingerprint in enumerate(crowded)
    }
    assert dict(count_near_duplicates(fingerprints_df).collect()) == expected
    assert count_near_duplicates(fingerprints_df.limit(0)).collect() == []
