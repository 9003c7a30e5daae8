"""DataFrame helpers that are robust to key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    transform,
    when,
    xxhash64,
)

from tidemark.functions.documents import constant_array
from tidemark.runtime import parallelism

# Maximum number of tasks that the rows of one key can be spread across.
NUM_SALTS = 1024
# Number of ids sampled per range in `compute_range_boundaries`.
SAMPLES_PER_RANGE = 64
# Past these limits, ranges get larger and samples sparser, which caps driver memory use at a few megabytes.
MAX_RANGES = 1 << 18
MAX_SAMPLED_IDS = 1 << 22


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id, text`` for the documents with a non-null id."""
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts.filter(col("doc_id").isNotNull())


def compute_corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the row count and the total size of ``text`` in bytes."""
    return tuple(
        texts.agg(count("*"), coalesce(F.sum(octet_length("text")), lit(0))).first()
    )


def estimate_num_tasks(
    spark: SparkSession, total_bytes: int, bytes_per_task: int
) -> int:
    """Return a multiple of the core count large enough to limit each task, or retry, to ``bytes_per_task``."""
    num_cores = parallelism(spark)
    return num_cores * max(1, -(-total_bytes // (num_cores * bytes_per_task)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    existing_cols = {name.lower() for name in df.columns}
    tmp_col = "_fields"
    while tmp_col in existing_cols:
        tmp_col += "_"
    df = df.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {name: col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn("_salt", pmod(F.hash(salt_by), lit(NUM_SALTS)))


def with_group_totals(
    input_df: DataFrame, key: str, salt_by: str, **aggs: tuple[Callable, Column | str]
) -> DataFrame:
    """Add per-key aggregates to every row, each specified as ``(F.sum or F.min or F.max, value)``.

    Groups are salted by a hash of ``salt_by``, so only a key's partial aggregates are shuffled to a single task.
    """
    salted = _with_salt(input_df, salt_by)
    partials = salted.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    totals = {
        name: agg_fn(name).over(Window.partitionBy(key))
        for name, (agg_fn, _) in aggs.items()
    }
    return salted.join(partials.withColumns(totals), [key, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the join key with a hash of ``salt_by`` to mitigate skew.

    Lookup rows are replicated only for the salts that occur, so rare keys add no overhead.
    """
    salted = _with_salt(df, salt_by)
    replicated = salted.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")


def compute_range_boundaries(texts: DataFrame, bytes_per_range: int) -> list[int]:
    """Return the sorted lower bounds of ``doc_id`` ranges with balanced row counts, enough to use all cores.

    Each range holds about ``bytes_per_range`` of ``text``. Sampling affects only the range sizes.
    """
    min_id, num_rows, total_bytes = texts.agg(
        F.min("doc_id"), count("doc_id"), F.sum(octet_length("text"))
    ).first()
    if not num_rows:
        return []
    num_ranges = min(
        max(
            texts.sparkSession.sparkContext.defaultParallelism,
            total_bytes // bytes_per_range + 1,
        ),
        MAX_RANGES,
    )
    sample_interval = -(
        -num_rows // min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLED_IDS)
    )
    sampled_df = (
        texts.select("doc_id")
        .filter(pmod(xxhash64("doc_id"), lit(sample_interval)) == 0)
        .distinct()
    )
    sample = np.sort(sampled_df.toArrow()["doc_id"].to_numpy())
    boundaries = (
        sample[len(sample) * np.arange(1, num_ranges) // num_ranges]
        if len(sample)
        else sample
    )
    return np.union1d(boundaries, [min_id]).tolist()


def find_range_index(doc_id: Column, boundaries: Sequence[int]) -> Column:
    """Binary search for the index of the range containing ``doc_id``. Ids below the first boundary get -1."""
    bounds = constant_array(boundaries, "bigint")
    steps = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(-1),
        lambda idx, step: when(get(bounds, idx + step) <= doc_id, idx + step).otherwise(
            idx
        ),
    )
