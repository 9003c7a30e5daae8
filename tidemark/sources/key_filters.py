"""Per-partition Bloom filters on a table's keys, used to prune ``period`` partitions during key lookups.

Each filter is a table of 4 KB bitmaps, and each key hashes to exactly one of them. The number of
bitmaps grows with the partition's key count, so filters are built and probed in parallel and the
false positive rate stays at about one in a million at any size.

A filter is built after its partition is written and stores a fingerprint (``stamp``) of the partition's
file names. Missing, incomplete or stale filters are rebuilt on demand, so neither an interrupted job
nor a partition rewrite can cause a false negative.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from tidemark.functions import sql
from tidemark.runtime import materialize, create_single_partition_df
from tidemark.sources.sinks import read_result

PERIOD_COL = "period"

# With fewer partitions or more lookup keys than these limits, scanning all stored keys is cheaper.
MIN_PERIODS = 12
MAX_PROBED_KEYS = 100_000
KEYS_PER_BITMAP = 1024

# A key's bit positions within a bitmap. The bitmap size is fixed by Spark.
_BIT_POSITION_EXPRS = [
    f"pmod(xxhash64(hash, {hash_index}), 32768)" for hash_index in range(16)
]
_FILTER_METADATA_SCHEMA = (
    f"{PERIOD_COL} date, stamp string, n_keys bigint, n_bitmaps bigint"
)
_FILTER_SCHEMA = (
    f"{_FILTER_METADATA_SCHEMA}, bitmap_no bigint, n_held bigint, bitmap binary"
)


def build_period_glob(periods: Iterable[date] | None) -> str:
    """Build a glob matching the given partition directories. ``None`` (all partitions) returns an empty string."""
    return "" if periods is None else f"{PERIOD_COL}={{{','.join(map(str, periods))}}}"


@dataclass(frozen=True)
class KeyBloomFilters:
    """Bloom filters stored alongside the Parquet table ``folder/name``. ``schema`` covers its keys and ``period``."""

    spark: SparkSession
    folder: str
    name: str
    schema: StructType

    def periods_to_search(self, df: DataFrame) -> list[date] | None:
        """Return the partitions that may contain any key in ``df``, or ``None`` to scan all of them.

        The input's own partitions are always included. They are about to change, so their filters aren't built yet.
        """
        fingerprints = self._stamps()
        if len(fingerprints) < MIN_PERIODS:
            return None
        hashes_df = materialize(self._hashed(df))
        input_key_counts = dict(hashes_df.groupBy(PERIOD_COL).count().collect())
        candidates = {
            period: digest
            for period, digest in fingerprints.items()
            if period not in input_key_counts
        }
        if not candidates or sum(input_key_counts.values()) > MAX_PROBED_KEYS:
            return None
        filter_sizes = self._current_sizes(candidates)
        if stale := {
            period: digest
            for period, digest in candidates.items()
            if period not in filter_sizes
        }:
            filter_sizes |= self._build(stale)
        return [*input_key_counts, *self._hits(hashes_df, filter_sizes)]

    @contextmanager
    def following_a_write(self) -> Iterator[None]:
        """Rebuild the filters of changed partitions on exit, except the latest partition, which is still growing."""
        before = self._stamps()
        yield
        after = sorted(self._stamps().items())
        changed = {
            period: digest
            for period, digest in after[:-1]
            if before.get(period) != digest
        }
        if changed and len(after) >= MIN_PERIODS:
            self._build(changed)

    def keys(self, periods: Iterable[date] | None = None) -> DataFrame:
        """Read the stored keys from the given partitions, or from all partitions by default."""
        return read_result(
            self.spark,
            self.folder,
            self.name,
            self.schema,
            part=build_period_glob(periods),
        )

    def _filters(self, periods: Iterable[date]) -> DataFrame:
        return read_result(
            self.spark,
            self.folder,
            f"{self.name}.filters",
            _FILTER_SCHEMA,
            part=build_period_glob(periods),
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        """Hash keys as JSON, which distinguishes nulls in different columns and ignores numeric type width."""
        key = struct(*(name for name in self.schema.names if name != PERIOD_COL))
        return df.select(
            PERIOD_COL, xxhash64(to_json(key, {"timeZone": "UTC"})).alias("hash")
        ).distinct()

    def _stamps(self) -> dict[date, str]:
        """Fingerprint each partition by hashing its file names, which Spark never reuses across writes."""
        digests = defaultdict(hashlib.sha256)
        for uri in sorted(self.keys().inputFiles()):
            _, partition, file_name = uri.rsplit("/", 2)
            digests[
                date.fromisoformat(partition.removeprefix(f"{PERIOD_COL}="))
            ].update(file_name.encode())
        return {period: digest.hexdigest() for period, digest in digests.items()}

    def _current_sizes(self, fingerprints: Mapping[date, str]) -> dict[date, int]:
        """Return the bitmap count of each filter that is complete and matches its partition's fingerprint."""
        by_filter = self._filters(fingerprints).groupBy(
            PERIOD_COL, "stamp", "n_keys", "n_bitmaps"
        )
        complete_df = by_filter.agg(F.sum("n_held").alias("n_held")).filter(
            "n_held = n_keys"
        )
        return {
            row[PERIOD_COL]: row.n_bitmaps
            for row in complete_df.collect()
            if row.stamp == fingerprints[row[PERIOD_COL]]
        }

    def _build(self, fingerprints: Mapping[date, str]) -> dict[date, int]:
        """Build filters for the given partitions. Sizes are powers of two to limit the distinct sizes to probe."""
        hashes_df = materialize(self._hashed(self.keys(fingerprints)))
        key_counts = dict(hashes_df.groupBy(PERIOD_COL).count().collect())
        filter_sizes = {
            period: 1 << ((count - 1) // KEYS_PER_BITMAP).bit_length()
            for period, count in key_counts.items()
        }
        metadata_rows = [
            (period, fingerprints[period], key_counts[period], filter_sizes[period])
            for period in key_counts
        ]
        metadata_df = create_single_partition_df(
            self.spark, metadata_rows, _FILTER_METADATA_SCHEMA
        )
        bitmaps_df = (
            hashes_df.join(broadcast(metadata_df), PERIOD_COL)
            .withColumn("bit", explode(expr(sql.array_sql(_BIT_POSITION_EXPRS))))
            .groupBy(*metadata_df.columns, expr("pmod(hash, n_bitmaps) AS bitmap_no"))
            .agg(
                *sql.to_aliased_columns(
                    n_held=f"count(*) DIV {len(_BIT_POSITION_EXPRS)}",
                    bitmap="bitmap_construct_agg(bit)",
                )
            )
        )
        writer = bitmaps_df.hint("rebalance", PERIOD_COL).write.partitionBy(PERIOD_COL)
        writer.save(
            f"{self.folder}/{self.name}.filters",
            "parquet",
            "overwrite",
            partitionOverwriteMode="dynamic",
        )
        return filter_sizes

    def _hits(
        self, hashes_df: DataFrame, filter_sizes: Mapping[date, int]
    ) -> list[date]:
        """Return the partitions whose filter matches any lookup key. At most ``MAX_PROBED_KEYS`` keys are broadcast."""
        if not filter_sizes:
            return []
        exploded_sizes = explode(
            expr(sql.array_sql(f"{size}L" for size in set(filter_sizes.values())))
        )
        probes_df = hashes_df.select("hash", exploded_sizes.alias("n_bitmaps"))
        probes_df = broadcast(
            probes_df.withColumn("bitmap_no", expr("pmod(hash, n_bitmaps)"))
        )
        byte_sql = "int(conv(hex(substr(bitmap, int({bit} DIV 8) + 1, 1)), 16, 10))"
        all_bits_set_sql = " AND ".join(
            f"getbit({byte_sql.format(bit=bit)}, int({bit} % 8)) = 1"
            for bit in _BIT_POSITION_EXPRS
        )
        matches_df = (
            self._filters(filter_sizes)
            .join(probes_df, ["n_bitmaps", "bitmap_no"])
            .filter(all_bits_set_sql)
        )
        return [
            period for (period,) in matches_df.select(PERIOD_COL).distinct().collect()
        ]
