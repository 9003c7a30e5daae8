"""Skew-tolerant joins of per-key lookup tables onto a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from tidemark.functions.sql import column, quote_identifier
from tidemark.operators.windows import group_hash
from tidemark.runtime import BROADCAST_BYTES, ROWS_PER_CHUNK, materialize

MAX_SALTED_GROUPS = 10_000
MAX_SALTS = 10_000
# Key frequencies in a stream aren't known in advance, so every key gets this many salts.
STREAM_SALTS = 32


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null join key from an input that is read twice upstream of a join.

    The optimizer would push this filter down to only one branch, preventing the two from sharing a scan.
    """
    return df.filter(
        " AND ".join(f"{quote_identifier(key)} IS NOT NULL" for key in keys) or "true"
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Inner- or left-join ``df`` with ``lookup_df``, which has one row per key.

    The lookup table is materialized, unless ``stored`` indicates it already is, and its size is estimated.
    Up to ``broadcastBytes`` it is broadcast to avoid a shuffle; above that both sides are shuffled,
    with skewed keys salted across many tasks.
    """
    lookup_df = lookup_df if stored else materialize(lookup_df)
    if _estimate_size_in_bytes(lookup_df) <= BROADCAST_BYTES.get(df.sparkSession):
        return df.join(broadcast(lookup_df), list(keys), how)
    if df.isStreaming:
        salted_df = df.withColumn(
            "_salt", pmod(xxhash64(*map(column, df.columns)), lit(STREAM_SALTS))
        )
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
        )
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
    return _salted_join(df, lookup_df, keys, how)


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``: eight bytes per field, plus strings and nested values."""
    size_exprs = [f"{8 * (1 + len(df.columns))}L"]
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType, DatetimeType)):
            size_exprs.append(
                f"coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
            )
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with only the skewed keys salted, replicating their lookup rows once per salt.

    A group outside the ``MAX_SALTED_GROUPS`` largest holds too small a fraction of the rows to
    matter, and is joined unsalted. Salts are hashed from row content, so they are deterministic
    across task retries.
    """
    n_chunks = ceil(col("count") / ROWS_PER_CHUNK.get(df.sparkSession))
    skewed_groups_df = materialize(
        df.groupBy(group_hash(keys).alias("_salted_group"))
        .count()
        .filter(n_chunks > 1)
        .orderBy(desc("count"))
        .limit(MAX_SALTED_GROUPS)
        .select("_salted_group", least(n_chunks, lit(MAX_SALTS)).alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        side_df = side_df.join(
            broadcast(skewed_groups_df),
            group_hash(keys) == col("_salted_group"),
            "left",
        )
        return side_df.withColumn("_salt", salt).drop("_salted_group", "_salts")

    salted_df = add_salt(df, pmod(xxhash64(*map(column, df.columns)), n_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
