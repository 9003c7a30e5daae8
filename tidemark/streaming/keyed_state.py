"""Skew-tolerant stateful streaming for rules that process each key's events in order.

Grouping directly by key would send all events for a hot key to one task, so they are reduced first:

1. Each micro-batch is split into slices of consecutive IDs. In parallel, each slice filters out events
   that can't change any state and packs the rest into one row per key.
2. The stateful operator records each key's state at the start of each slice, then applies the packed
   events. The full slices pass through under their own stateless keys.
3. Given its initial state, each slice evaluates its own events, again in parallel.

The state store reads and writes only the keys in the micro-batch, and restores the correct version when a
micro-batch is replayed after a restart. Slice boundaries don't affect the results or the state.

Spark builds a pandas DataFrame per key, column by column, which costs far more than the rule itself,
especially for numeric columns. The stateful operator therefore gets just two columns that need no conversion.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.errors import InputError
from tidemark.runtime import ROWS_PER_CHUNK, IntSetting, materialize, parallelism
from tidemark.sources.tables import stream_parquet
from tidemark.streaming.runner import Pace, start

SLICE_COL = "slice"
# A backlog is processed in micro-batches of this size, which bounds the packed events per key.
MICRO_BATCH_BYTES = IntSetting("spark.tidemark.deliveryBytes", 256 << 20)

_TASK_BYTES = 32 << 20
_SQL_TYPES = {"<i8": "bigint", "<f8": "double"}
_REDUCED_SCHEMA = pa.schema(
    {"key": pa.string(), SLICE_COL: pa.int64(), "content": pa.binary()}
)
_STATE_OUTPUT_COLUMNS = pd.Index(["key", "content"])
# Pass-through slices are grouped by slice ID. Event keys get this prefix to avoid colliding with those IDs.
_KEY_PREFIX = "key:"


@dataclass(frozen=True)
class StateRule:
    """State transition rule for events grouped by a string ``key`` and ordered by an integer ID.

    ``event`` is the dtype of the columns the rule reads and ``state`` is the dtype of its state, both with
    timestamps in microseconds. ``matters(events, keys)`` returns the indices of events that could change
    state, given a slice sorted by dictionary-encoded key and ID. ``advance(state, events)`` returns a key's
    state after applying those events; a new key's state is ``None``.
    """

    key: str
    order: str
    event: np.dtype
    state: np.dtype
    matters: Callable[[np.ndarray, np.ndarray], np.ndarray]
    advance: Callable[[tuple | None, np.ndarray], tuple]

    @property
    def entry(self) -> np.dtype:
        return np.dtype([(SLICE_COL, "i8"), *self.state.descr])


def read_rate_limited_stream(
    spark: SparkSession, location: str, table: str, pace: Pace
) -> DataFrame:
    """Stream a table's files, at most ``deliveryBytes`` per micro-batch unless ``pace`` sets a file limit."""
    return stream_parquet(
        spark, location, table, pace.files_per_trigger, MICRO_BATCH_BYTES.get(spark)
    )


def start_stateful_stream(
    events: DataFrame,
    rule: StateRule,
    handler: Callable[[DataFrame, DataFrame, int], None],
    output: str,
    pace: Pace,
    state_ttl_seconds: int = 0,
) -> StreamingQuery:
    """Call ``handler(events, initial_states_df, micro_batch_id)`` for each micro-batch of an event stream.

    Events must not contain nulls. They are deduplicated and tagged with their ``slice``. ``initial_states_df``
    holds each key's state, if any, at the start of each of its slices. If ``state_ttl_seconds`` is set, a
    processing-time timeout evicts the state of keys that have been inactive for that long.
    """
    if state_ttl_seconds and not pace.interval:
        raise InputError(
            "Only a stream that keeps running can forget silent keys, so give it an interval"
        )
    spark = events.sparkSession
    slice_schema = f"{events.schema.toDDL()}, {SLICE_COL} bigint"
    slice_size = ROWS_PER_CHUNK.get(spark)

    def update_state(
        group_key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (name,) = group_key
        parts = (
            (part[SLICE_COL], part["content"])
            for pdf in pdfs
            for _, part in pdf.to_numpy().tolist()
        )
        if state.hasTimedOut:
            state.remove()
        elif not name.startswith(_KEY_PREFIX):
            yield from (
                _build_state_output_row(None, serialized_slice)
                for _, serialized_slice in parts
            )
        else:
            current_state = state.getOption
            initial_states = []
            for slice_id, packed_events in sorted(parts):
                initial_states += (
                    [] if current_state is None else [(slice_id, *current_state)]
                )
                current_state = rule.advance(
                    current_state, np.frombuffer(packed_events, rule.event)
                )
            state.update(current_state)
            if state_ttl_seconds:
                state.setTimeoutDuration(1000 * state_ttl_seconds)
            if initial_states:
                yield _build_state_output_row(
                    name.removeprefix(_KEY_PREFIX),
                    np.array(initial_states, rule.entry).tobytes(),
                )

    def process_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        df = materialize(micro_batch_df)
        if not df.isEmpty():
            state_schema = f"{rule.key} string, {_dtype_to_ddl(rule.entry)}"
            initial_states_df = df.where("key IS NOT NULL").mapInArrow(
                lambda batches: _decode_entries(batches, rule), state_schema
            )
            handler(
                df.where("key IS NULL").mapInArrow(_deserialize_slices, slice_schema),
                initial_states_df,
                micro_batch_id,
            )

    timeout_conf = (
        GroupStateTimeout.ProcessingTimeTimeout
        if state_ttl_seconds
        else GroupStateTimeout.NoTimeout
    )
    stateful_df = (
        events.mapInArrow(_deduplicate_batches, events.schema)
        .repartitionByRange(
            max(parallelism(spark), MICRO_BATCH_BYTES.get(spark) // _TASK_BYTES),
            rule.order,
        )
        .mapInArrow(
            lambda batches: reduce_events(batches, rule, slice_size),
            f"key string, {SLICE_COL} bigint, content binary",
        )
        .selectExpr(
            f"coalesce('{_KEY_PREFIX}' || key, string({SLICE_COL})) AS name",
            f"struct({SLICE_COL}, content) AS part",
        )
        .groupBy("name")
        .applyInPandasWithState(
            update_state,
            "key string, content binary",
            _dtype_to_ddl(rule.state),
            "update",
            timeout_conf,
        )
    )
    return start(stateful_df, process_micro_batch, output, pace)


def reduce_events(
    batches: Iterator[pa.RecordBatch], rule: StateRule, slice_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a range partition into slices, each identified by its first event ID.

    For each slice, emit one row per key with the events that could change state, plus one row with the full slice.
    """
    if not (input_batches := list(batches)):
        return
    sorted_table = _drop_duplicate_rows(pa.Table.from_batches(input_batches)).sort_by(
        rule.order
    )
    for slice_start in range(0, len(sorted_table), slice_size):
        slice_id = sorted_table[rule.order][slice_start].as_py()
        slice_table = sorted_table.slice(slice_start, slice_size).sort_by(
            [(rule.key, "ascending"), (rule.order, "ascending")]
        )
        encoded_keys = slice_table[rule.key].combine_chunks().dictionary_encode()
        keys = encoded_keys.indices.to_numpy().astype(np.int64)
        n_keys = len(encoded_keys.dictionary)
        events = np.empty(len(slice_table), rule.event)
        for name in rule.event.names:
            events[name] = (
                slice_table[name].cast(pa.from_numpy_dtype(rule.event[name])).to_numpy()
            )
        relevant_indices = rule.matters(events, keys)
        offsets = (
            keys[relevant_indices].searchsorted(np.arange(n_keys + 1)) * events.itemsize
        ).astype(np.int32)
        packed_events = pa.Array.from_buffers(
            pa.binary(),
            n_keys,
            [None, *map(pa.py_buffer, (offsets, events[relevant_indices].tobytes()))],
        )
        yield pa.record_batch(
            [encoded_keys.dictionary, [slice_id] * n_keys, packed_events],
            schema=_REDUCED_SCHEMA,
        )
        serialized_slice = _serialize_arrow(
            slice_table.append_column(SLICE_COL, pa.repeat(slice_id, len(slice_table)))
        )
        yield pa.record_batch(
            [[None], [slice_id], [serialized_slice]], schema=_REDUCED_SCHEMA
        )


def running_latest_masks(
    timestamps: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: timestamps at or after all preceding ones for their key, and those strictly after."""
    ranks = np.unique(timestamps, return_inverse=True)[1] + keys * len(timestamps)
    running_max = np.maximum.accumulate(ranks)
    return ranks == running_max, np.diff(running_max, prepend=-1) > 0


def _dtype_to_ddl(dtype: np.dtype) -> str:
    return ", ".join(
        f"{name} {_SQL_TYPES[type_code]}" for name, type_code in dtype.descr
    )


def _build_state_output_row(key: str | None, content: bytes) -> pd.DataFrame:
    """Build a one-row DataFrame from an object array and a prebuilt column index to skip pandas type inference."""
    return pd.DataFrame(
        np.array([[key, content]], object), columns=_STATE_OUTPUT_COLUMNS, dtype=object
    )


def _drop_duplicate_rows(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate within each Arrow batch before the shuffle, as all copies of an event go to one range partition."""
    for batch in batches:
        yield from _drop_duplicate_rows(pa.table(batch)).to_batches()


def _serialize_arrow(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"].to_pylist():
            yield from pa.ipc.open_stream(content)


def _decode_entries(
    batches: Iterator[pa.RecordBatch], rule: StateRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = batch["content"].to_pylist()
        entries = np.frombuffer(b"".join(contents), rule.entry)
        key_indices = np.repeat(
            np.arange(len(batch)),
            [len(content) // entries.itemsize for content in contents],
        )
        yield pa.record_batch(
            {rule.key: batch["key"].take(key_indices)}
            | {name: entries[name].copy() for name in rule.entry.names}
        )
