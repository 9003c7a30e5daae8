"""Streaming drift counters, stored in a table partitioned by period so micro-batches read only what they affect.

Late rows can arrive for a batch or day at any time, so no watermark could safely evict its counters from
Spark's state store. In a table, historical counters add no processing cost until a late row arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tidemark.functions import sql
from tidemark.operators.joins import join_lookup
from tidemark.runtime import materialize
from tidemark.sources.keyed import KeyedTable

# Parallel variance merge (Chan, Golub and LeVeque, 1979), numerically stable for a small variance and a large mean.
_ADDED_WEIGHT_SQL = "try_divide(added.n_values, former.n_values + added.n_values)"
_MEAN_DELTA_SQL = "(added.new_mean - former.new_mean)"
_MERGE_EXPRS = {
    "n": "former.n + added.n",
    "n_values": "former.n_values + added.n_values",
    "new_mean": f"former.new_mean + {_ADDED_WEIGHT_SQL} * {_MEAN_DELTA_SQL}",
    "new_std": f"""sqrt(
        {_ADDED_WEIGHT_SQL} * pow(added.new_std, 2) + (1 - {_ADDED_WEIGHT_SQL}) * (pow(former.new_std, 2) + {_ADDED_WEIGHT_SQL} * pow({_MEAN_DELTA_SQL}, 2)))""",
}


def merge_counts(
    counters: KeyedTable,
    counts_df: DataFrame,
    groups_df: DataFrame,
    micro_batch_id: int,
) -> DataFrame:
    """Merge a micro-batch's counts by feature and category into the table and return all totals for its groups.

    ``groups_df`` has one row per key in ``counts_df``, with the columns that determine the table's period.
    Each counter records the ID of the last micro-batch merged into it, so a replay after a restart isn't
    double-counted. The table must therefore stay with the stream's checkpoint, which assigns those IDs.
    """
    keys = list(counters.keys)
    groups_df = materialize(groups_df)
    counts_df = counts_df.selectExpr("*", f"{micro_batch_id}L AS delivery")
    period_counts_df = counters.read(
        counts_df.schema, counters.periods_holding(groups_df)
    )
    existing_df = join_lookup(
        period_counts_df, groups_df.select(*keys), keys, stored=True
    )

    def nest_with_join_key(df: DataFrame, alias: str) -> DataFrame:
        """Nest each row under ``alias`` with a struct join key, so that null categories compare equal."""
        return df.select(
            struct(*keys, "feature", "category").alias("counter"),
            struct("*").alias(alias),
        )

    measures = {
        name: f"coalesce({expr}, former.{name}, added.{name})"
        for name, expr in _MERGE_EXPRS.items()
    }
    merged_columns = sql.to_aliased_columns(
        **{name: measures[name] for name in counts_df.columns if name in measures},
        delivery=f"{micro_batch_id}L",
    )
    totals_df = (
        nest_with_join_key(existing_df, "former")
        .join(nest_with_join_key(counts_df, "added"), "counter", "full")
        .withColumn(
            "added", F.expr("if(former.delivery = added.delivery, NULL, added)")
        )
        .select("counter.*", *merged_columns)
    )
    totals_df = materialize(join_lookup(totals_df, groups_df, keys, stored=True))
    counters.upsert(totals_df, replacing=groups_df)
    return totals_df


def upsert_counts(
    counters: KeyedTable, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert counters whose period never changes, and return all counters for the affected groups."""
    counters.upsert(updates_df)
    return join_lookup(
        counters.read(updates_df.schema, counters.periods_of(updates_df)),
        updates_df.select(*keys).distinct(),
        keys,
    )
