"""Frequent phrase mining and collocation scoring, using the SON algorithm (Savasere, Omiecinski and Navathe, 1995).

1. Hash-partition the documents into shards and mine each shard in full, with the minimum support scaled
   down to its share of the data. A globally frequent phrase is frequent in at least one shard.
2. Take the union of the locally frequent phrases as the candidate set.
3. Count the candidates in every shard and filter on the totals. The counts are exact.

Adding shards quickly lowers the local support to one, which disables pruning. The shard count therefore
stays small regardless of corpus size, and each shard is mined by many tasks: phrases are hashed into
*buckets* (the ``division`` column) by their first two words, and the unit of work is a *cell*, one bucket
of one shard. A cell only needs the candidates of its own bucket, so candidates are never collected or
broadcast. A bucket skewed by a very common bigram gets extra shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from tidemark.errors import InputError
from tidemark.llm.arrays import to_binary_array, to_bytes_and_offsets, iter_slices
from tidemark.llm.frames import (
    compute_corpus_size,
    salted_join,
    estimate_num_tasks,
    sanitize_text,
)
from tidemark.llm.language import UNDETERMINED
from tidemark.llm.phrase_windows import PhraseWindows, count_phrases
from tidemark.operators.windows import top_n_per_group
from tidemark.runtime import materialize, materialize_and_release

_SLICE_BYTES = 2 << 20
_TASK_BYTES = 64 << 20
# A cell id packs the bucket in its high bits and the shard in this many low bits.
_SHARD_BITS = 24
# Only the largest buckets hold enough of the corpus to need extra shards.
_MAX_HEAVY_BUCKETS = 500_000
_RANKING_PARTITIONS = 256

_BLOCKS_SCHEMA = "lang string, cell long, support long, windows binary, uses binary"
_COUNTS_SCHEMA = "lang string, phrase string, occurrences long"


@dataclass(frozen=True)
class PhraseSettings:
    """Phrase mining settings. ``shards`` and ``cell_bytes`` control partitioning and do not affect the result."""

    min_count: int = 100
    max_words: int = 5
    shards: int = 8
    cell_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(self.min_count, self.shards, self.cell_bytes) < 1 or self.max_words < 2:
            raise InputError(
                "The settings for phrases must be positive, and allow for two words"
            )


DEFAULT_SETTINGS = PhraseSettings()


@dataclass(frozen=True)
class _ShardLayout:
    """The number of shards for each bucket.

    ``divisions`` is the bucket count, ``heavy`` holds the skewed bucket ids in ascending order, and ``shards``
    holds their shard counts. The last entry is the default for all other buckets.
    """

    divisions: int
    heavy: np.ndarray
    shards: np.ndarray

    def shards_of(self, bucket_ids: np.ndarray) -> np.ndarray:
        indices = self.heavy.searchsorted(bucket_ids)
        return self.shards[np.where(self.heavy[indices] == bucket_ids, indices, -1)]


def frequent_phrases(
    documents: DataFrame, settings: PhraseSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the words and phrases that occur at least ``min_count`` times in a language.

    Returns ``lang, phrase, occurrences, lang_words``, where ``lang_words`` is the language's total word count.

    ASCII letters are lowercased. Words are split on spaces and tabs, and phrases never span ``.,;:!?``
    or a line break. Overlapping occurrences are counted. A null ``lang`` becomes ``und``, and null or
    empty text has no words. Every row is counted, including duplicates and rows without a ``doc_id``.
    Other columns are ignored, and empty input gives empty output.
    """
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNDETERMINED))
    texts = documents.select(
        lang.alias("lang"),
        xxhash64("doc_id", "text").alias("deal"),
        sanitize_text().alias("text"),
    )
    num_buckets = (
        compute_corpus_size(documents)[1]
        * settings.max_words
        // (settings.shards * settings.cell_bytes)
        + 1
    )
    bucket_sizes = materialize(
        _compute_bucket_sizes(texts, num_buckets, settings.max_words)
    )
    layout = _plan_shard_layout(bucket_sizes, num_buckets, settings)

    num_cells = num_buckets * settings.shards + int(layout.shards[:-1].sum())
    num_tasks = estimate_num_tasks(
        documents.sparkSession, num_cells * settings.cell_bytes, _TASK_BYTES
    )
    cells = (
        _blocks(texts, layout, settings)
        .repartition(num_tasks, "lang", "cell")
        .groupBy("lang", "cell")
    )
    locally_frequent = cells.applyInArrow(
        _mine_frequent_phrases, f"{_COUNTS_SCHEMA}, cell long, support long"
    )
    # With a support of one the local counts are already complete, so those buckets skip the second pass.
    mined = locally_frequent.groupBy(
        "lang", "phrase", shiftright("cell", _SHARD_BITS).alias("division"), "support"
    )
    mined = mined.agg(F.sum("occurrences").alias("occurrences"))
    candidates = (
        _replicate_candidates(mined, layout)
        .repartition(num_tasks, "lang", "cell")
        .groupBy("lang", "cell")
    )
    counts = cells.cogroup(candidates).applyInArrow(_count_candidates, _COUNTS_SCHEMA)
    totals = counts.groupBy("lang", "phrase").agg(
        F.sum("occurrences").alias("occurrences")
    )
    frequent = materialize_and_release(
        totals.filter(col("occurrences") >= settings.min_count)
    )
    return salted_join(
        frequent,
        bucket_sizes.groupBy("lang").agg(F.sum("n_words").alias("lang_words")),
        "lang",
        "phrase",
    )


def score_collocations(phrases: DataFrame, absorbing_percent: int = 100) -> DataFrame:
    """Score the multi-word :func:`frequent_phrases` by lift, the ratio of observed to expected frequency.

    For a split into two parts that occur ``left`` and ``right`` times, ``score`` is
    ``floor(1000 * occurrences * lang_words / (left * right))``, computed exactly. The lowest-scoring
    split is used, with ties going to the earliest. A phrase is dropped if it is subsumed by a longer
    frequent phrase that accounts for at least ``absorbing_percent`` of its occurrences.
    """
    phrases = materialize(phrases)
    words = split("phrase", " ")
    split_pos = col("cut")
    num_words = size(words)

    def subphrase(start: Column | int, length: Column) -> Column:
        return struct(
            "lang", array_join(F.slice(words, start, length), " ").alias("phrase")
        )

    def with_count(df: DataFrame, count_col: str, join_key: Column) -> DataFrame:
        counts = phrases.select(
            struct("lang", "phrase").alias("part"), col("occurrences").alias(count_col)
        )
        return salted_join(
            df.withColumn("part", join_key), counts, "part", "phrase"
        ).drop("part")

    splits = phrases.filter(num_words > 1).withColumn(
        "cut", explode(sequence(lit(1), num_words - 1))
    )
    left_counts = with_count(splits, "left", subphrase(1, split_pos))
    right_counts = with_count(
        splits.select("lang", "phrase", "cut"),
        "right",
        subphrase(split_pos + 1, num_words),
    )
    as_decimal = "CAST({} AS decimal(19, 0))".format
    score = expr(
        f"({as_decimal('occurrences')} * lang_words * 1000) DIV ({as_decimal('`left`')} * `right`)"
    )
    min_scores = (
        left_counts.join(right_counts, ["lang", "phrase", "cut"])
        .groupBy("lang", "phrase", "occurrences", "lang_words")
        .agg(
            F.min(struct(score.alias("score"), "cut", "left", "right")).alias("weakest")
        )
    )
    # Checking one-word extensions is enough: any longer superphrase contains one that is at least as frequent.
    subphrases = inline(array(subphrase(1, num_words - 1), subphrase(2, num_words)))
    superphrase_counts = phrases.filter(num_words > 2).select(
        col("occurrences").alias("outer"), subphrases
    )
    superphrase_counts = superphrase_counts.groupBy("lang", "phrase").agg(
        F.max("outer").alias("outer")
    )
    not_subsumed = 100 * coalesce("outer", lit(0)) < absorbing_percent * col(
        "occurrences"
    )
    collocations = min_scores.join(
        superphrase_counts, ["lang", "phrase"], "left"
    ).filter(not_subsumed)
    return collocations.select(
        "lang", "phrase", "occurrences", "lang_words", "weakest.*"
    )


def top_collocations(scored: DataFrame, per_language: int) -> DataFrame:
    """Return the top rows of :func:`score_collocations` for each language, with a 1-based ``rank``.

    Rows are ordered by score descending, then occurrences descending, then the phrase's bytes.
    Ranking runs in two stages so that no single task sorts an entire language.
    """
    order = [desc("score"), desc("occurrences"), "phrase"]
    salted = scored.withColumn("part", pmod(F.hash("phrase"), lit(_RANKING_PARTITIONS)))
    local_top_n = top_n_per_group(
        salted, ["lang", "part"], order, per_language, "rank"
    ).drop("part")
    return top_n_per_group(local_top_n, ["lang"], order, per_language, "rank")


def _iter_windows_by_language(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[tuple[pa.Scalar, PhraseWindows, np.ndarray]]:
    """Yield the language, windows and document hashes (``deal``) of single-language chunks of a few megabytes."""
    for batch in batches:
        for lang in batch["lang"].unique():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            for offset, texts in iter_slices(rows["text"], _SLICE_BYTES, len(rows)):
                windows = PhraseWindows.of(texts, max_words)
                if len(windows.words):
                    yield lang, windows, rows["deal"].to_numpy()[
                        offset : offset + len(texts)
                    ]


def _assign_buckets(windows: PhraseWindows, num_buckets: int) -> np.ndarray:
    return (windows.heads % np.uint64(num_buckets)).astype(np.int64)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values, in no particular order, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _compute_bucket_sizes(
    texts: DataFrame, num_buckets: int, max_words: int
) -> DataFrame:
    """Return ``lang, division, n_bytes, n_words``: the window bytes and word count per language and bucket."""

    def compute_partial_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, windows, _ in _iter_windows_by_language(batches, max_words):
            bucket_ids, indices = _factorize(_assign_buckets(windows, num_buckets))
            n_bytes, n_words = (
                np.bincount(indices, n).astype(np.int64)
                for n in (windows.n_bytes, windows.sizes == 1)
            )
            langs = pa.repeat(lang, len(bucket_ids))
            yield pa.record_batch(
                {
                    "lang": langs,
                    "division": bucket_ids,
                    "n_bytes": n_bytes,
                    "n_words": n_words,
                }
            )

    partial_sizes = texts.mapInArrow(
        compute_partial_sizes, "lang string, division long, n_bytes long, n_words long"
    )
    return partial_sizes.groupBy("lang", "division").agg(
        *(F.sum(name).alias(name) for name in ("n_bytes", "n_words"))
    )


def _plan_shard_layout(
    bucket_sizes: DataFrame, num_buckets: int, settings: PhraseSettings
) -> _ShardLayout:
    required_shards = least(
        ceil(F.sum("n_bytes") / settings.cell_bytes), lit(1 << _SHARD_BITS)
    ).alias("shards")
    skewed = (
        bucket_sizes.groupBy("division")
        .agg(required_shards)
        .filter(col("shards") > settings.shards)
    )
    largest = (
        skewed.orderBy(desc("shards"), "division")
        .limit(_MAX_HEAVY_BUCKETS)
        .toArrow()
        .sort_by("division")
    )
    bucket_ids, shard_counts = (column.to_numpy() for column in largest.columns)
    return _ShardLayout(
        num_buckets,
        np.append(bucket_ids, num_buckets),
        np.append(shard_counts, settings.shards),
    )


def _blocks(
    texts: DataFrame, layout: _ShardLayout, settings: PhraseSettings
) -> DataFrame:
    """Pack the windows into binary rows, deduplicated per row. Within a bucket, the document alone determines the shard."""

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, windows, doc_hashes in _iter_windows_by_language(
            batches, settings.max_words
        ):
            buckets = _assign_buckets(windows, layout.divisions)
            cells, indices = _factorize(
                buckets << _SHARD_BITS
                | doc_hashes[windows.owners] % layout.shards_of(buckets)
            )
            encoded = windows.written().dictionary_encode()
            packed_keys, counts = np.unique(
                indices << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            starts = packed_keys.searchsorted(np.arange(len(cells) + 1) << 32)
            data, offsets = to_bytes_and_offsets(
                encoded.dictionary.take(packed_keys & 0xFFFFFFFF)
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(cells)),
                    "cell": cells,
                    "support": -(
                        -settings.min_count // layout.shards_of(cells >> _SHARD_BITS)
                    ),
                    "windows": to_binary_array(data, offsets[starts]).cast(pa.binary()),
                    "uses": to_binary_array(
                        counts.astype(np.uint32).view(np.uint8), 4 * starts
                    ).cast(pa.binary()),
                }
            )

    return texts.mapInArrow(pack_windows, _BLOCKS_SCHEMA)


def _unpack_cell(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    window_bytes, count_bytes = (
        to_bytes_and_offsets(cell[name].combine_chunks())[0]
        for name in ("windows", "uses")
    )
    return window_bytes, count_bytes.view(np.uint32)


def _with_group_keys(counts: pa.Table, group: pa.Table, *key_cols: str) -> pa.Table:
    for name in key_cols:
        counts = counts.append_column(name, pa.repeat(group[name][0], len(counts)))
    return counts


def _mine_frequent_phrases(cell: pa.Table) -> pa.Table:
    """Return the phrases that meet the cell's local support threshold."""
    support = cell["support"][0].as_py()
    frequent = count_phrases(*_unpack_cell(cell), lambda _, counts: counts >= support)
    return _with_group_keys(frequent, cell, "lang", "cell", "support")


def _replicate_candidates(found: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Replicate each candidate to the cells of its bucket, returning ``lang, cell, phrase, settled``.

    A phrase whose count is already final (``settled``) goes to a single cell, which passes it through.
    Any other phrase has a support above one, so its bucket has fewer than ``min_count`` shards.
    """

    @arrow_udf("long")
    def get_shard_counts(bucket_ids: pa.Array) -> pa.Array:
        return pa.array(layout.shards_of(bucket_ids.to_numpy()))

    num_shards = col("shards")
    is_final = col("support") == 1
    single_shard = array(pmod(xxhash64("phrase"), num_shards))
    target_shards = when(is_final, single_shard).otherwise(
        sequence(lit(0), num_shards - 1)
    )
    cell = shiftleft("division", _SHARD_BITS) + col("shard")
    return (
        found.withColumn("shards", get_shard_counts("division"))
        .withColumn("shard", explode(target_shards))
        .select(
            "lang",
            cell.alias("cell"),
            "phrase",
            when(is_final, col("occurrences")).alias("settled"),
        )
    )


def _count_candidates(cell: pa.Table, candidates: pa.Table) -> pa.Table:
    """Count how often each candidate of the cell's bucket occurs in the cell."""
    final_counts = (
        candidates.select(["lang", "phrase", "settled"])
        .rename_columns({"settled": "occurrences"})
        .drop_null()
    )
    if len(final_counts) == len(candidates) or not len(cell):
        return final_counts
    candidate_phrases = candidates["phrase"].combine_chunks().cast(pa.large_binary())
    counts = count_phrases(
        *_unpack_cell(cell),
        lambda phrases, _: pc.is_in(phrases, candidate_phrases).to_numpy(False),
    )
    return _with_group_keys(counts, cell, "lang")
