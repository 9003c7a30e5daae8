"""SimHash fingerprints and Hamming-distance search, using only native Spark expressions.

Each term casts a weighted vote on all 64 bits of its hash, and the fingerprint takes the majority for
each bit (Charikar, 2002). The search splits fingerprints into blocks. Two that differ in at most
``radius`` bits match in all but at most ``radius`` blocks, so they collide in the table keyed on the
matching blocks (Manku, Jain and Das Sarma, 2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline_outer,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    xxhash64,
)

from tidemark.errors import InputError
from tidemark.functions.sql import column
from tidemark.llm.frames import salted_join, sanitize_text, with_group_totals
from tidemark.llm.text import UNSPACED_SCRIPT_RANGES
from tidemark.runtime import materialize

FINGERPRINT_BITS = 64
_UNSPACED_CHARS = "".join(
    f"{chr(first)}-{chr(last)}" for first, last in UNSPACED_SCRIPT_RANGES
)
_WORD_CHARS = r"\p{L}\p{M}\p{Nd}"
# In scripts written without spaces, each character is a word. ASCII comes first because it is fastest to match.
WORD_PATTERN = rf"[a-z0-9[[{_WORD_CHARS}]&&[^{_UNSPACED_CHARS}]]]+|[{_WORD_CHARS}]"


def compute_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_width: int = 5
) -> DataFrame:
    """Return the ``keys`` and the 64-bit ``fingerprint`` of each document's full ``text``.

    Terms are shingles of lowercased words; a text shorter than one shingle yields a single term. Each
    occurrence is weighted by its length in bytes, since longer words are rarer. Weights don't depend
    on other documents, so identical texts have identical fingerprints in any corpus. A tied vote gives
    a 0 bit, and a text that is null or has no words gets fingerprint 0.

    Rows with the same keys, including null keys, are aggregated into one row; duplicating a document
    has no effect. Other columns are ignored, and empty input gives empty output. Votes are partially
    aggregated before the shuffle.
    """
    key_cols = [f"key_{i}" for i in range(len(keys))]
    words = regexp_extract_all(lower(sanitize_text()), lit(WORD_PATTERN), 0).alias(
        "words"
    )
    words_df = documents.select(
        *(column(key).alias(name) for key, name in zip(keys, key_cols)), words
    )
    num_shingles = greatest(size("words") - (shingle_width - 1), lit(1))
    word_cols = [f"word_{i}" for i in range(shingle_width)]
    shifted_words = (
        F.slice("words", i + 1, num_shingles) for i in range(shingle_width)
    )
    terms = words_df.select(*key_cols, inline_outer(arrays_zip(*shifted_words))).toDF(
        *key_cols, *word_cols
    )
    weight = sum(coalesce(octet_length(word_col), lit(0)) for word_col in word_cols)
    terms = terms.select(
        *key_cols,
        xxhash64(*word_cols).alias("hash"),
        weight.cast("long").alias("weight"),
    )

    # Shifting a bit into the sign position and sign-extending it produces a mask for the weight.
    bit_weight_sums = (
        expr(
            f"sum(weight & ((hash << {FINGERPRINT_BITS - 1 - bit}) >> {FINGERPRINT_BITS - 1})) AS ayes_{bit}"
        )
        for bit in range(FINGERPRINT_BITS)
    )
    votes = terms.groupBy(*key_cols).agg(
        F.sum("weight").alias("votes"), *bit_weight_sums
    )
    fingerprint_sql = " | ".join(
        f"IF(2 * ayes_{bit} > votes, 1L << {bit}, 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    return votes.select(*key_cols, expr(fingerprint_sql)).toDF(*keys, "fingerprint")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def table_masks(radius: int, num_blocks: int) -> list[int]:
    """Return the bitmask of each table's key blocks as a signed integer."""
    if not 0 <= radius < num_blocks <= FINGERPRINT_BITS:
        raise InputError(
            f"There must be more blocks than the radius, and at most {FINGERPRINT_BITS}"
        )
    boundaries = [
        FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = map(sum, combinations(block_masks, num_blocks - radius))
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    radius: int = 3,
    num_blocks: int = 6,
    rows_per_salt: int = 1000,
) -> DataFrame:
    """Return ``fingerprint, other, distance`` for every pair of distinct fingerprints within ``radius`` bits.

    Each pair appears once, with the smaller fingerprint first. Fingerprints are deduplicated and nulls
    are dropped. A higher ``num_blocks`` gives more tables with longer keys, and so fewer chance
    collisions: six suits billions of fingerprints, eight suits hundreds of billions. Buckets with more
    than ``rows_per_salt`` entries are salted across several tasks. Neither setting changes the result.
    """
    masks = expr(
        f"array({', '.join(f'{mask}L' for mask in table_masks(radius, num_blocks))})"
    )
    entries = (
        fingerprints.select("fingerprint")
        .dropna()
        .distinct()
        .withColumn("mask", explode(masks))
    )
    entries = entries.withColumn(
        "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    )
    entries = with_group_totals(
        entries, "bucket", "fingerprint", size=(F.sum, lit(1))
    ).filter("size > 1")
    entries = materialize(
        entries.withColumn("salts", ceil(col("size") / rows_per_salt))
    )

    # Salt each bucket's self-join as a grid: replicate one side along the rows and the other along the columns.
    salt = pmod(xxhash64("fingerprint"), "salts")
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    left = entries.select(
        "bucket", "mask", "fingerprint", salt.alias("row"), all_salts.alias("column")
    )
    right = entries.select(
        "bucket", "mask", "fingerprint", all_salts.alias("row"), salt.alias("column")
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("other"))
    pairs = left.join(
        right.withColumnRenamed("fingerprint", "other"),
        ["bucket", "mask", "row", "column"],
    )
    pairs = pairs.filter(
        (col("fingerprint") < col("other")) & (bit_count(diff_bits) <= radius)
    )
    match_clauses = [
        f"WHEN (fingerprint ^ other) & {mask}L = 0 THEN {mask}L"
        for mask in table_masks(radius, num_blocks)
    ]
    unique_pairs = pairs.filter(f"mask = CASE {' '.join(match_clauses)} END")
    return unique_pairs.select(
        "fingerprint", "other", bit_count(diff_bits).alias("distance")
    )


def count_near_duplicates(
    fingerprints: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """Return ``doc_id, n_near``: the number of other rows within ``radius`` bits in a stored fingerprint table.

    Exact duplicates are counted without generating pairs. Rows with a null fingerprint are dropped.
    """
    fingerprints = fingerprints.select("doc_id", "fingerprint").dropna(
        subset="fingerprint"
    )
    exact_counts = fingerprints.groupBy("fingerprint").count()
    pairs = find_near_duplicate_pairs(fingerprints, radius, num_blocks)
    edges = pairs.selectExpr(
        "stack(2, fingerprint, other, other, fingerprint) AS (near, fingerprint)"
    )
    neighbor_counts = edges.join(exact_counts, "fingerprint").select(
        col("near").alias("fingerprint"), "count"
    )
    totals = (
        exact_counts.unionByName(neighbor_counts)
        .groupBy("fingerprint")
        .agg((F.sum("count") - 1).alias("n_near"))
    )
    return salted_join(fingerprints, totals, "fingerprint", "doc_id").select(
        "doc_id", "n_near"
    )
