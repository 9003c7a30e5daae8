"""TF-IDF weights for word shingles, using exact document frequencies over the whole corpus.

A shingle's weight is ``(1 + ln tf) * (1 + ln(N / df))``, with no minimum frequency. The frequencies
are never collected or broadcast; they are joined to the texts as packed rows:

1. Texts are hash-partitioned into chunks of bounded size, and each chunk counts its distinct shingles.
2. The partial counts are sharded by hash, and each node of an aggregation tree sums one shard from a
   fixed number of chunks. With more chunks than that, the nodes split their sums into finer shards
   for another level to aggregate.
3. The totals are propagated back down from each node to its sources. At any scale a node holds about
   one chunk's worth of shingles, and even a shingle found in every document adds only a few entries.
4. Each chunk sorts its totals by shard and attaches to every text the frequencies of its shingles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from tidemark.llm import text
from tidemark.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    iter_slices,
    sizes_to_offsets,
)
from tidemark.llm.frames import compute_corpus_size, estimate_num_tasks
from tidemark.runtime import parallelism

_CHUNK_BYTES = 4 << 20
_CHUNK_DOCUMENTS = 50_000
_CHUNKS_PER_TASK = 32
# Log2 of a node's maximum fan-in and fan-out. Two levels are enough for a million chunks.
_FANOUT_BITS = 10
_PARTIAL_COUNTS_SCHEMA = "source long, shard long, shingles binary, documents binary"
_TOTAL_COUNTS_SCHEMA = "source long, shard long, documents binary"


@dataclass(frozen=True)
class ShingleWeights:
    """TF-IDF weighting for shingles of ``width`` words, where ``documents`` is the corpus document count."""

    width: int
    documents: int
    portions: int
    tasks: int

    def weigh(
        self, texts: pa.Array, frequencies: pa.Array
    ) -> tuple[text.RaggedArray, np.ndarray]:
        """Return each text's distinct shingles and their weights, given ``frequencies`` from :meth:`map_weighed`."""
        shingles, term_freqs = self._bags(texts)
        return shingles, self._weights(
            term_freqs, _unpack_arrays(frequencies, self._count_type)[0]
        )

    def level(
        self, shingles: text.RaggedArray, weights: np.ndarray, frequencies: pa.Array
    ) -> np.ndarray:
        """Return the weights with each document frequency floored at its text's median frequency minus one.

        Near-duplicates make their shared text frequent while their edits stay rare, so similarity drops as a
        cluster grows. With the floor, an edit weighs as much as the surrounding text. A text is unaffected if
        half of its shingles occur in at most two documents.
        """
        doc_freqs = _unpack_arrays(frequencies, self._count_type)[0].astype(np.int64)
        row_indices = shingles.owners
        offsets = row_indices.astype(np.int64) * (self.documents + 1)
        medians = (np.sort(offsets + doc_freqs) - offsets)[
            (shingles.starts[:-1] + (shingles.sizes - 1) // 2)[row_indices]
        ]
        adjusted = weights.copy()
        is_rare = doc_freqs < medians - 1
        adjusted[is_rare] *= self._weights(1, medians[is_rare] - 1) / self._weights(
            1, doc_freqs[is_rare]
        )
        return adjusted

    def map_weighed(
        self,
        texts: DataFrame,
        transform: Callable[[pa.Table, text.RaggedArray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``transform(rows, shingles, weights)`` to the corpus in small slices.

        The rows include an extra ``frequencies`` column, from which a text's weights can be recomputed anywhere.
        """

        def count_shingles(key: tuple, rows: pa.Table) -> pa.Table:
            hashes = np.concatenate(
                [
                    self._bags(batch)[0].values
                    for _, batch in iter_slices(rows["text"].combine_chunks())
                ]
            )
            return self._sharded(
                key[0], *np.unique(hashes, return_counts=True), _FANOUT_BITS
            )

        def transform_chunk(rows: pa.Table, shard_totals: pa.Table) -> pa.Table:
            bags = [
                (offset, *self._bags(batch))
                for offset, batch in iter_slices(rows["text"].combine_chunks())
            ]
            hashes = [shingles.values for _, shingles, _ in bags]
            # Shards are hash ranges, so sorting by shard aligns the totals with the chunk's sorted shingles.
            totals, _ = _unpack_arrays(
                shard_totals.sort_by("shard")["documents"].combine_chunks(),
                self._count_type,
            )
            totals = totals[np.unique(np.concatenate(hashes), return_inverse=True)[1]]
            results = []
            for (offset, shingles, term_freqs), doc_freqs in zip(
                bags, np.split(totals, sizes_to_offsets(list(map(len, hashes)))[1:-1])
            ):
                batch = rows.slice(offset, len(shingles.sizes)).drop_columns("portion")
                batch = batch.append_column(
                    "frequencies", _pack_arrays(doc_freqs, shingles.starts)
                )
                results.append(
                    transform(batch, shingles, self._weights(term_freqs, doc_freqs))
                )
            return pa.concat_tables(results)

        chunk_id = pmod(xxhash64(*texts.columns), lit(self.portions))
        chunks = self._grouped(texts.withColumn("portion", chunk_id), "portion")
        totals_df = self._totals(
            chunks.applyInArrow(count_shingles, _PARTIAL_COUNTS_SCHEMA),
            self.portions,
            _FANOUT_BITS,
        )
        return chunks.cogroup(self._grouped(totals_df, "source")).applyInArrow(
            transform_chunk, schema
        )

    def _totals(
        self, partial_counts: DataFrame, num_sources: int, shard_bits: int
    ) -> DataFrame:
        """Return corpus totals for each row of partial counts. A shard id is the top ``shard_bits`` bits of a hash."""
        num_groups = -(-num_sources >> _FANOUT_BITS)
        extra_bits = min(_FANOUT_BITS, (num_groups - 1).bit_length())

        def sum_counts(
            node: pa.Table,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            hashes, offsets = _unpack_arrays(
                node["shingles"].combine_chunks(), np.dtype(np.uint64)
            )
            counts, _ = _unpack_arrays(
                node["documents"].combine_chunks(), self._count_type
            )
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            return (
                unique_hashes,
                np.bincount(inverse, counts).astype(self._count_type),
                inverse,
                offsets,
            )

        def aggregate_and_reshard(node: pa.Table) -> pa.Table:
            return self._sharded(
                node["group"][0], *sum_counts(node)[:2], shard_bits + extra_bits
            )

        def propagate_totals(
            node: pa.Table, parent_totals: pa.Table | None
        ) -> pa.Table:
            _, totals, inverse, offsets = sum_counts(node)
            if parent_totals is not None:
                totals, _ = _unpack_arrays(
                    parent_totals.sort_by("part")["documents"].combine_chunks(),
                    self._count_type,
                )
            return node.select(["source", "shard"]).append_column(
                "documents", _pack_arrays(totals[inverse], offsets)
            )

        nodes = self._grouped(
            partial_counts.withColumn("group", shiftright("source", _FANOUT_BITS)),
            "group",
            "shard",
        )
        if num_groups == 1:
            return nodes.applyInArrow(
                lambda node: propagate_totals(node, None), _TOTAL_COUNTS_SCHEMA
            )
        parent_df = self._totals(
            nodes.applyInArrow(aggregate_and_reshard, _PARTIAL_COUNTS_SCHEMA),
            num_groups,
            shard_bits + extra_bits,
        )
        parent_df = parent_df.selectExpr(
            "source", f"shard >> {extra_bits} AS below", "shard AS part", "documents"
        )
        return nodes.cogroup(self._grouped(parent_df, "source", "below")).applyInArrow(
            propagate_totals, _TOTAL_COUNTS_SCHEMA
        )

    def _sharded(
        self, source: pa.Scalar, hashes: np.ndarray, counts: np.ndarray, shard_bits: int
    ) -> pa.Table:
        """Pack sorted hashes and their counts into one row per non-empty shard."""
        shards = (hashes >> np.uint64(64 - shard_bits)).astype(np.int64)
        offsets = np.append(np.flatnonzero(np.diff(shards, prepend=-1)), len(hashes))
        key_columns = {
            "source": pa.repeat(source, len(offsets) - 1),
            "shard": shards[offsets[:-1]],
        }
        value_columns = {
            "shingles": _pack_arrays(hashes, offsets),
            "documents": _pack_arrays(counts.astype(self._count_type), offsets),
        }
        return pa.table(key_columns | value_columns)

    def _grouped(self, df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(self.tasks, *keys).groupBy(*keys)

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(self.documents)

    def _bags(self, texts: pa.Array) -> tuple[text.RaggedArray, np.ndarray]:
        """Return each text's distinct shingles and their term frequencies."""
        return text.count_unique_values(
            text.hash_shingles(
                _get_alphabet().terms(text.to_code_points(texts)), self.width
            )
        )

    def _weights(
        self, term_freqs: np.ndarray | int, doc_freqs: np.ndarray
    ) -> np.ndarray:
        return (1 + np.log(term_freqs)) * (
            1 + np.log(self.documents / doc_freqs.astype(np.float64))
        )


def fit_shingle_weights(texts: DataFrame, width: int = 5) -> ShingleWeights:
    """Build a :class:`ShingleWeights` sized for the corpus, whose ``text`` column must not contain nulls."""
    num_documents, total_bytes = compute_corpus_size(texts)
    chunks_by_size = min(
        num_documents,
        max(total_bytes // _CHUNK_BYTES, num_documents // _CHUNK_DOCUMENTS) + 1,
    )
    num_chunks = max(chunks_by_size, 2 * parallelism(texts.sparkSession))
    return ShingleWeights(
        width,
        num_documents,
        num_chunks,
        estimate_num_tasks(texts.sparkSession, num_chunks, _CHUNKS_PER_TASK),
    )


@cache
def _get_alphabet() -> text.Alphabet:
    return text.Alphabet()


def _pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` delimited by ``offsets`` into one binary value."""
    return to_binary_array(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )


def _unpack_arrays(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into flat values and offsets; the inverse of :func:`_pack_arrays`."""
    data, offsets = to_bytes_and_offsets(packed)
    return data.view(dtype), offsets // dtype.itemsize
