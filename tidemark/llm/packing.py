"""Vector bin packing of training examples into sequences using the dot-product heuristic.

Each example consumes three resources in a sequence: tokens, one segment, and loss tokens (tokens
that contribute to the training loss). Sequences are filled greedily: among the examples that fit,
pick the one whose demand vector has the largest dot product with the remaining capacity, with each
dimension normalized by its limit (Panigrahy, Talwar, Uyeda and Wieder, 2011).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.errors import InputError
from tidemark.llm.arrays import (
    iter_sorted_groups,
    to_list_array,
    expand_spans,
    sizes_to_offsets,
)
from tidemark.llm.frames import compute_corpus_size, estimate_num_tasks, sanitize_text
from tidemark.llm.tokenizing import (
    HuggingFaceTokenizer,
    serialize_token_ids,
    encode_in_slices,
)
from tidemark.operators.windows import running_sum, with_window_aggregates
from tidemark.runtime import materialize

PIECES_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, token_ids binary"
EXCHANGES_SCHEMA = "conv_id long, start long, length long, loss_tokens long, token_ids binary, loss_mask binary"
# Very long conversations are chunked in parallel, in spans of turns that fill roughly this many sequences.
SEQUENCES_PER_STRETCH = 256

_BYTES_PER_TOKEN = 4
_TASK_BYTES = 256 << 20


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise InputError("The limits of a sequence must be positive")


def chunk_documents(
    documents: DataFrame,
    tokenizer: HuggingFaceTokenizer,
    end_id: int,
    limits: SequenceLimits,
) -> DataFrame:
    """Tokenize each document's full ``text``, append ``end_id`` and split it into chunks within ``limits``.

    ``start`` is the chunk's token offset in the document, and every token is a loss token. Null or empty
    text yields one chunk containing only ``end_id``. Rows with null or duplicate ids are included.
    Other columns are ignored. Empty input produces empty output.
    """
    chunk_size = min(limits.tokens, limits.loss_tokens)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or tokenizer.open(end_id)
            for slice_start, ids in encode_in_slices(encode, batch["text"]):
                doc_lengths = np.diff(ids.offsets.to_numpy())
                chunk_counts = -(-doc_lengths // chunk_size)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
                starts = (
                    expand_spans(np.zeros_like(chunk_counts), chunk_counts) * chunk_size
                )
                lengths = np.minimum(chunk_size, doc_lengths[doc_indices] - starts)
                chunks = serialize_token_ids(
                    to_list_array(ids.values, sizes_to_offsets(lengths))
                )
                columns = [
                    batch["doc_id"].take(slice_start + doc_indices),
                    starts,
                    lengths,
                    lengths,
                    doc_lengths[doc_indices],
                    chunks,
                ]
                yield pa.record_batch(
                    columns,
                    [
                        "doc_id",
                        "start",
                        "length",
                        "loss_tokens",
                        "doc_tokens",
                        "token_ids",
                    ],
                )

    texts_df = documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts_df.mapInArrow(chunk_partition, PIECES_SCHEMA)


def estimate_chunk_count(documents: DataFrame, limits: SequenceLimits) -> int:
    """Estimate how many chunks :func:`chunk_documents` will produce from the corpus size in bytes."""
    num_rows, num_bytes = compute_corpus_size(documents)
    return num_rows + num_bytes // (
        _BYTES_PER_TOKEN * min(limits.tokens, limits.loss_tokens)
    )


def build_conversation_examples(
    turns: DataFrame,
    tokenizer: HuggingFaceTokenizer,
    end_id: int,
    limits: SequenceLimits,
    loss_role: str = "assistant",
) -> DataFrame:
    """Build training examples from conversation turns with columns ``conv_id, turn, role, text``.

    Returns ``conv_id, start, length, loss_tokens, token_ids, loss_mask``. Every turn ends with ``end_id``,
    and only ``loss_role`` turns contribute to the loss; the mask has one byte per token. A conversation
    that exceeds a limit is split at turn boundaries, and mid-turn only if the turn itself is too long.
    Each token belongs to exactly one example, and ``start`` is the example's token offset in the conversation.

    Null turn numbers sort first, ties are broken by content hash, and duplicate turns are preserved.
    Null text is treated as empty, and turns with a null ``conv_id`` form a single conversation.
    Other columns are ignored. Empty input produces empty output.
    """

    @arrow_udf("binary")
    def encode_turns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.open(end_id)
        for texts in batches:
            for _, ids in encode_in_slices(encode, texts):
                yield serialize_token_ids(ids)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        spans = groupby(rows, itemgetter(0, 1))
        examples = (
            (key[0], *chunk)
            for key, group in spans
            for chunk in chunk_turns((row[2:] for row in group), limits)
        )
        for example_batch in batched(examples, 1024):
            conv_ids, *columns = zip(*example_batch)
            yield pa.record_batch(
                [pa.array(conv_ids, pa.int64()), *map(pa.array, columns)],
                EXCHANGES_SCHEMA.split()[::2],
            )

    is_loss_turn = col("role").eqNullSafe(loss_role).alias("bears_loss")
    num_tokens = expr("octet_length(ids) DIV 4")
    encoded_df = turns.select(
        col("conv_id").cast("long"),
        "turn",
        encode_turns(sanitize_text()).alias("ids"),
        is_loss_turn,
    )
    tiebreakers = {
        "content": xxhash64("ids", "bears_loss"),
        "copy": monotonically_increasing_id(),
    }
    offsets_df = with_window_aggregates(
        materialize(encoded_df.withColumns(tiebreakers)),
        ["conv_id"],
        ["turn", *tiebreakers],
        end=running_sum(num_tokens),
    )
    span_expr = f"start DIV {SEQUENCES_PER_STRETCH * limits.tokens} AS stretch"
    spans_df = offsets_df.withColumn("start", col("end") - num_tokens).selectExpr(
        "conv_id", span_expr, "start", "ids", "bears_loss"
    )
    return (
        spans_df.repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", "start")
        .mapInArrow(chunk_partition, EXCHANGES_SCHEMA)
    )


def chunk_turns(
    turns: Iterable[tuple[int, bytes, bool]], limits: SequenceLimits
) -> Iterator[tuple[int, int, int, bytes, bytes]]:
    """Group consecutive ``(start, ids, bears_loss)`` turns into chunks within ``limits``.

    Yields ``(start, length, loss_tokens, token_ids, loss_mask)`` for each chunk.
    """
    chunk_start, ids, mask = 0, b"", b""
    for turn_start, turn_ids, is_loss_turn in turns:
        max_tokens = (
            min(limits.tokens, limits.loss_tokens) if is_loss_turn else limits.tokens
        )
        for offset in range(0, len(turn_ids) // 4, max_tokens):
            slice_ids = turn_ids[4 * offset : 4 * (offset + max_tokens)]
            slice_mask = bytes([is_loss_turn]) * (len(slice_ids) // 4)
            if (
                len(mask + slice_mask) > limits.tokens
                or (mask + slice_mask).count(1) > limits.loss_tokens
            ):
                yield chunk_start, len(mask), mask.count(1), ids, mask
                ids, mask = b"", b""
            chunk_start = turn_start + offset - len(mask)
            ids = ids + slice_ids
            mask = mask + slice_mask
    if mask:
        yield chunk_start, len(mask), mask.count(1), ids, mask


def pack_examples(
    examples: DataFrame,
    keys: Sequence[str],
    limits: SequenceLimits,
    pool_size: int = 8192,
    expected: int | None = None,
) -> DataFrame:
    """Assign each example a ``sequence_id`` and token ``offset`` based on its ``length`` and ``loss_tokens``.

    Examples are hash-partitioned by ``keys`` into pools of roughly ``pool_size``, which are packed in
    parallel. Within a sequence, examples are contiguous from offset 0. Ties are broken by shortest length,
    then lowest keys, so the result is independent of input partitioning. Unless ``expected`` provides an
    approximate row count, the examples are materialized and counted first.

    All rows are returned, and duplicates are packed separately. Null or negative sizes are treated as 0.
    An example that exceeds a limit on its own gets a null ``sequence_id`` and ``offset``. Existing columns
    with those names are overwritten. Empty input produces empty output.
    """
    nested_df = examples.drop("sequence_id", "offset").select(
        struct("*").alias("example")
    )
    if expected is None:
        nested_df = materialize(nested_df)
        expected = nested_df.count()
    num_pools = max(1, -(-expected // pool_size))
    key_cols = [col("example")[name] for name in keys]
    size_names = ("length", "loss_tokens")
    size_cols = [
        greatest(col("example")[name].cast("long"), lit(0)).alias(name)
        for name in size_names
    ]
    pooled_df = nested_df.select(
        "example", *size_cols, pmod(xxhash64(*key_cols), lit(num_pools)).alias("pool")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in iter_sorted_groups(batches, "pool"):
            base_id = pool_id << 32
            for table in _rebatch(pool_batches, 2 * pool_size):
                local_ids, offsets = bin_pack_pool(
                    *(table[name].to_numpy() for name in size_names), limits
                )
                assignments = [
                    pa.array(values, mask=local_ids < 0)
                    for values in (base_id + local_ids, offsets)
                ]
                yield from pa.table(
                    [table["example"], *assignments],
                    ["example", "sequence_id", "offset"],
                ).to_batches()
                base_id += int(local_ids.max()) + 1

    schema = StructType(
        [
            *nested_df.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    num_tasks = min(
        num_pools,
        estimate_num_tasks(
            examples.sparkSession, 4 * limits.tokens * expected, _TASK_BYTES
        ),
    )
    partitioned_df = pooled_df.repartitionById(
        num_tasks, pmod("pool", lit(num_tasks)).cast("int")
    )
    packed_df = partitioned_df.sortWithinPartitions(
        "pool", *key_cols, *size_names
    ).mapInArrow(pack_partition, schema)
    return packed_df.select("example.*", "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed examples into ``sequence_id, segment_lengths, token_ids``, plus ``loss_mask`` if present.

    Each sequence is padded to the token limit unless its length is a power of two. Examples with a null
    ``sequence_id`` are dropped and other columns are ignored. Empty input produces empty output.
    """
    padding = {"token_ids": pad_id.to_bytes(4, "little"), "loss_mask": b"\0"}
    payload_cols = [name for name in padding if name in packed_df.columns]
    segments = sort_array(
        collect_list(struct("offset", "length", *payload_cols))
    ).alias("parts")
    sequences_df = (
        packed_df.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(segments, F.sum("length").alias("used"))
    )
    pad_length = (
        when(bit_count("used") == 1, 0)
        .otherwise(limits.tokens - col("used"))
        .cast("int")
    )

    def concat_and_pad(name: str) -> Column:
        return concat(
            _concat_binary(f"parts.{name}"),
            unhex(repeat(lit(padding[name].hex()), pad_length)),
        )

    lengths = col("parts.length").alias("segment_lengths")
    return sequences_df.select(
        "sequence_id",
        lengths,
        *(concat_and_pad(name).alias(name) for name in payload_cols),
    )


def _concat_binary(array_col: str) -> Column:
    return aggregate(array_col, lit(b""), lambda acc, part: concat(acc, part))


def bin_pack_pool(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool and return each example's local sequence id (-1 if it exceeds a limit) and token offset."""
    sequence_ids = np.full(len(lengths), -1)
    offsets = np.zeros(len(lengths), np.int64)
    valid_indices = np.flatnonzero(
        (lengths <= limits.tokens) & (loss_tokens <= limits.loss_tokens)
    )
    # Examples with identical demands are scored once and packed in input order.
    pending_by_demand: dict[tuple[int, int], list[int]] = {}
    for example_idx in valid_indices[::-1].tolist():
        pending_by_demand.setdefault(
            (int(lengths[example_idx]), int(loss_tokens[example_idx])), []
        ).append(example_idx)
    demands = sorted(pending_by_demand)
    token_demands, loss_demands = np.array(demands, np.float64).reshape(-1, 2).T.copy()
    num_pending, sequence_id = len(valid_indices), 0
    while num_pending:
        token_budget = limits.tokens
        loss_budget = limits.loss_tokens
        for _ in range(limits.segments):
            # Every example uses one segment, so that term of the dot product is constant and can be omitted.
            cutoff = token_demands.searchsorted(token_budget, "right")
            scores = token_demands[:cutoff] * (
                token_budget / limits.tokens**2
            ) + loss_demands[:cutoff] * (loss_budget / limits.loss_tokens**2)
            scores[loss_demands[:cutoff] > loss_budget] = -1
            if not cutoff or scores[best := scores.argmax()] < 0:
                break
            queue = pending_by_demand[demands[best]]
            example_idx = queue.pop()
            sequence_ids[example_idx], offsets[example_idx] = (
                sequence_id,
                limits.tokens - token_budget,
            )
            token_budget = token_budget - demands[best][0]
            loss_budget = loss_budget - demands[best][1]
            num_pending = num_pending - 1
            if not queue:
                loss_demands[best] = limits.loss_tokens + 1
        sequence_id += 1
    return sequence_ids, offsets


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield tables of at most ``size`` rows. A pool needs more than one only when many rows share the same keys."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) > size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    yield buffer
