"""Exact window aggregates that stay parallel on skewed data.

A standard window sends each group to one task. Here a group larger than ``rowsPerPiece`` is split
into contiguous chunks, as in range partitioning. The window runs within each chunk, and a small
table with one row per chunk supplies the partial aggregates of the other chunks.
The split points affect only task balance, never the results.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from tidemark.functions.documents import constant_array
from tidemark.functions.sql import to_aliased_columns, quote_identifier
from tidemark.runtime import ROWS_PER_CHUNK

MAX_CUTS = 8192
_SAMPLES_PER_CHUNK = 16
_CHUNK_COL = "_piece"

# Cheaply samples the key and ordering columns of roughly the given fraction of rows.
Sampler = Callable[[float], DataFrame]


@dataclass(frozen=True)
class WindowAggregate:
    """A sum, minimum or maximum up to the current row, or over the row's whole group."""

    function: Callable[[Column | str], Column]
    value: Column | str
    carry_over: Callable[[Column, Column], Column] | None = None
    last_row: int = Window.currentRow

    @property
    def is_running(self) -> bool:
        return self.carry_over is not None


def running_sum(value: Column | str) -> WindowAggregate:
    """Sum a non-null value up to and including the current row."""
    return WindowAggregate(
        F.sum, value, lambda chunk_sum, offset: chunk_sum + coalesce(offset, lit(0))
    )


def running_max(value: Column | str) -> WindowAggregate:
    return WindowAggregate(F.max, value, greatest)


def preceding_max(value: Column | str) -> WindowAggregate:
    """Compute the maximum over preceding rows; null for the first row of a group."""
    return WindowAggregate(F.max, value, greatest, last_row=-1)


def running_row_number() -> WindowAggregate:
    """Compute the 1-based row number within each group."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> WindowAggregate:
    return WindowAggregate(F.sum, value)


def group_min(value: Column | str) -> WindowAggregate:
    return WindowAggregate(F.min, value)


def _group_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *map(quote_identifier, keys)])})"


def group_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-width hash of the group keys. ``keys`` may be empty."""
    return expr(_group_hash_sql(keys))


def is_cut(keys: Sequence[str], group_hashes: Iterable[int]) -> Column:
    """Check whether a row belongs to an oversized group found by :func:`find_split_points`."""
    return expr(
        f"{_group_hash_sql(keys)} IN ({', '.join(f'{group}L' for group in group_hashes)})"
    )


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sampler: Sampler | None = None,
) -> dict[int, list[dict]]:
    """Return evenly spaced split points for each oversized group, keyed by group hash.

    By default rows are sampled by the hash of their keys, a filter that Spark pushes below
    aggregations. At most ``MAX_CUTS`` split points are returned, regardless of input size.
    """
    max_samples = MAX_CUTS * _SAMPLES_PER_CHUNK

    def sample_by_hash(fraction: float) -> DataFrame:
        return df.filter(
            shiftrightunsigned(xxhash64(*keys, *order_by), 2) <= int(fraction * 2**62)
        )

    def sample_sort_keys(fraction: float) -> DataFrame:
        return (sampler or sample_by_hash)(fraction).select(
            to_json(_place(keys, order_by), {"timeZone": "UTC"})
        )

    fraction = min(_SAMPLES_PER_CHUNK / ROWS_PER_CHUNK.get(df.sparkSession), 1.0)
    samples = sample_sort_keys(fraction).take(max_samples)
    if len(samples) == max_samples:
        samples = sample_sort_keys(
            fraction * 0.9 * max_samples / sample_sort_keys(fraction).count()
        ).take(max_samples)

    points_by_group = defaultdict(list)
    for point in map(json.loads, {row[0] for row in samples}):
        points_by_group[point["_group"]].append(point)

    def nulls_first_key(point: dict) -> list:
        return [(name in point, point.get(name)) for name in order_by]

    return {
        group: sorted(points, key=nulls_first_key)[
            _SAMPLES_PER_CHUNK::_SAMPLES_PER_CHUNK
        ]
        for group, points in sorted(points_by_group.items())
        if len(points) > _SAMPLES_PER_CHUNK
    }


def _place(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return struct(group_hash(keys).alias("_group"), *order_by)


def _with_chunk_ids(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    splits: dict[int, list[dict]],
) -> DataFrame:
    """Assign chunk IDs to rows of split groups by binary search. Other groups get null.

    Each search step is a separate projection, which keeps it in generated code.
    """
    df = df.withColumns(
        {"_place": _place(keys, order_by), _CHUNK_COL: when(is_cut(keys, splits), 0)}
    )
    boundaries = [point for points in splits.values() for point in points]
    boundary_type = df.schema["_place"].dataType.simpleString()
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = constant_array(
            boundaries[2**power - 1 :: 2 ** (power + 1)], boundary_type
        )
        in_upper_half = get(midpoints, _CHUNK_COL) <= expr("_place")
        df = df.withColumn(
            _CHUNK_COL, expr(f"2 * {_CHUNK_COL}") + when(in_upper_half, 1).otherwise(0)
        )
    return df.drop("_place")


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window over grouped rows in ascending order, with oversized groups split into chunks.

    The ordering columns should be unique within a group, so aggregate duplicates into counts first.
    The input may be read more than once: materialize it if it is expensive or nondeterministic.
    """

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sampler: Sampler | None = None,
    ) -> SkewAwareWindow:
        """Eagerly sample the input and split any oversized groups."""
        splits = find_split_points(df, keys, order_by, sampler)
        return cls(
            _with_chunk_ids(df, keys, order_by, splits) if splits else df,
            keys,
            order_by,
            bool(splits),
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_CHUNK_COL)

    @property
    def _parts(self) -> list[str]:
        return [*self.keys, _CHUNK_COL] if self.is_cut else list(self.keys)

    @property
    def piece(self) -> WindowSpec:
        """The window spec for one chunk: a whole group, or a contiguous range of a split group."""
        return Window.partitionBy(*self._parts).orderBy(*self.order)

    def rows_with(self, columns: dict[str, Column]) -> DataFrame:
        """Return the rows with additional columns, which may be computed over :attr:`piece`."""
        return self._rows.withColumns(columns).drop(_CHUNK_COL)

    def piece_sizes(self) -> DataFrame:
        """Return the row ``count`` of each chunk, for checking ``rowsPerPiece``."""
        return self._rows.groupBy(*self._parts).count()

    def add(self, **aggregates: WindowAggregate) -> SkewAwareWindow:
        """Add a column per aggregate. Successive calls share one shuffle and sort."""
        window = self.piece
        df = self._rows.withColumns(
            {
                name: agg.function(agg.value).over(
                    _apply_window_frame(window, agg, agg.last_row)
                )
                for name, agg in aggregates.items()
            }
        )
        if self.is_cut:
            df = self._carry_over(df, aggregates)
        return replace(self, _rows=df)

    def _carry_over(
        self, df: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        # Unsplit groups are aggregated under chunk -1, which never matches in the join. A filter on
        # the chunk ID would be pushed down and cause the input to be recomputed.
        key_exprs = {
            f"_key_{i}": f"if({_CHUNK_COL} IS NULL, NULL, {quote_identifier(key)})"
            for i, key in enumerate(self.keys)
        }
        partials_df = self._rows.groupBy(
            *to_aliased_columns(**key_exprs, _from=f"coalesce({_CHUNK_COL}, -1)")
        ).agg(
            *(agg.function(agg.value).alias(name) for name, agg in aggregates.items())
        )
        window = Window.partitionBy(*key_exprs, expr("_from < 0")).orderBy("_from")
        cross_chunk_cols = {
            f"_other_{name}": agg.function(name).over(
                _apply_window_frame(window, agg, -1)
            )
            for name, agg in aggregates.items()
        }
        # Safe to broadcast: one row per chunk of a split group, so at most 2 * MAX_CUTS + 1 rows.
        cross_chunk_df = broadcast(
            partials_df.withColumns(cross_chunk_cols).drop(*aggregates)
        )
        join_conditions = [
            f"{alias} <=> {quote_identifier(key)}"
            for alias, key in zip(key_exprs, self.keys)
        ]
        join_conditions.append(f"_from = coalesce({_CHUNK_COL}, -2)")

        def merge_partials(name: str, agg: WindowAggregate) -> Column:
            local = col(name)
            cross_chunk = col(f"_other_{name}")
            return (
                agg.carry_over(local, cross_chunk)
                if agg.is_running
                else coalesce(cross_chunk, local)
            )

        return (
            df.join(cross_chunk_df, expr(" AND ".join(join_conditions)), "left")
            .withColumns(
                {name: merge_partials(name, agg) for name, agg in aggregates.items()}
            )
            .drop(*key_exprs, "_from", *cross_chunk_cols)
        )


def _apply_window_frame(
    window: WindowSpec, agg: WindowAggregate, running_end: int
) -> WindowSpec:
    end = running_end if agg.is_running else Window.unboundedFollowing
    return window.rowsBetween(Window.unboundedPreceding, end)


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per window aggregate; see :class:`SkewAwareWindow`."""
    return SkewAwareWindow.of(df, keys, order_by).add(**aggregates).rows


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies this limit before the shuffle too (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group shuffles ``n`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)
