"""Arrow and NumPy helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tidemark.runtime import collect_bounded

VECTOR_SUMS_SCHEMA = "key string, start long, vector array<double>"
# Vectors are summed in stretches of this many numbers, and each stretch at first in this many tasks.
_VECTOR_CHUNK_SIZE = 2048
_NUM_SUBTOTALS = 4


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers with the SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of these sizes begin, and lastly where the final one ends."""
    starts = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=starts[1:])
    return starts


def expand_spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of all spans, one span after another."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(
    values: np.ndarray | pa.Array, starts: np.ndarray
) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), values)


def concat_lists(parts: pa.LargeListArray, starts: np.ndarray) -> pa.LargeListArray:
    """Concatenate the runs of lists that begin at ``starts``."""
    return to_list_array(parts.values, parts.offsets.to_numpy()[starts])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values in one array, and where each value begins."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    starts = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]],
        starts - starts[0],
    )


def to_binary_array(data: np.ndarray, starts: np.ndarray) -> pa.LargeBinaryArray:
    """The inverse of :func:`bytes_of`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(starts, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)


def iter_slices(
    texts: pa.Array, max_bytes: int = 1 << 18, max_rows: int = 4096
) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices, each after its first row's number, so that working memory stays small.

    A text longer than ``max_bytes`` is a slice of its own and is never cut.
    """
    pa.default_memory_pool().release_unused()
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        fitting = (
            int(np.searchsorted(starts, starts[first] + max_bytes, "right")) - 1 - first
        )
        rows = min(max(fitting, 1), max_rows)
        yield first, texts.slice(first, rows)
        first += rows


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Each value of an integer key with its rows, as a stream, from batches that are sorted by the key."""

    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            ):
                yield int(keys[start]), batch.slice(start, end - start)

    for value, parts in groupby(runs(), itemgetter(0)):
        yield value, map(itemgetter(1), parts)


def sum_vectors_by_key(
    vectors: Iterable[tuple[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Add up a stream of keyed vectors. The sums come in stretches, with the schema ``VECTOR_SUMS``."""
    return _merge_partial_sums(
        (key, start, vector.ravel()[start : start + _VECTOR_CHUNK_SIZE])
        for key, vector in vectors
        for start in range(0, vector.size, _VECTOR_CHUNK_SIZE)
    )


def _merge_partial_sums(
    stretches: Iterable[tuple[str, int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[str, int], np.ndarray] = {}
    for key, start, stretch in stretches:
        totals[key, start] = totals.get((key, start), 0) + stretch.astype(np.float64)
    if totals:
        keys, starts = zip(*totals)
        yield pa.record_batch(
            {"key": keys, "start": starts, "vector": list(totals.values())}
        )


def collect_sums(
    partial_sums: DataFrame, max_keys: int, size: int, what: str
) -> dict[str, np.ndarray]:
    """Add up what :func:`summed` gave for each partition, and fetch one vector of ``size`` numbers per key."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            for batch in batches
        )
        return _merge_partial_sums(row for batch in columns for row in zip(*batch))

    subtotals = partial_sums.repartition(
        "key", "start", pmod(F.hash("vector"), lit(_NUM_SUBTOTALS))
    )
    totals = (
        subtotals.mapInArrow(add, VECTOR_SUMS_SCHEMA)
        .repartition("key", "start")
        .mapInArrow(add, VECTOR_SUMS_SCHEMA)
    )
    stretches = sorted(
        collect_bounded(totals, max_keys * -(-size // _VECTOR_CHUNK_SIZE), what)
    )
    return {
        key: np.concatenate([row.vector for row in rows])
        for key, rows in groupby(stretches, itemgetter(0))
    }
