"""Tables that support inserts and upserts by key, at a cost proportional to the change rather than the table size."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, max_by, struct

from tidemark.runtime import materialize, create_single_partition_df
from tidemark.sources import files
from tidemark.sources.key_filters import PERIOD_COL, KeyBloomFilters, build_period_glob
from tidemark.sources.sinks import FORMAT_OPTIONS, Schema, read_result, write_result


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet or JSON Lines table, partitioned by the SQL date expression ``period``.

    New keys are appended, and only partitions containing an updated key are rewritten. Their new content
    is first staged in a write-ahead journal alongside the table and flagged as pending, so if a run is
    interrupted while overwriting partitions, the next run completes the write.

    Keys are looked up in their own partition unless ``keys_move`` allows them to change partitions. In that
    case Bloom filters identify other candidate partitions, and a JSON table keeps a Parquet copy of its keys.
    """

    spark: SparkSession
    folder: str
    name: str
    keys: Sequence[str]
    period: str = "NULL"
    file_format: str = "parquet"
    keys_move: bool = False

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self, schema: Schema, periods: Sequence[date] | None = None) -> DataFrame:
        """Read all or selected partitions. For the writer only, as it first completes any interrupted upsert."""
        self._apply_journal()
        return read_result(
            self.spark,
            self.folder,
            self.name,
            schema,
            self.file_format,
            build_period_glob(periods),
        )

    def periods_of(self, df: DataFrame) -> list[date]:
        """Return the partitions that the rows belong to, or an empty list if the table doesn't exist yet."""
        return (
            _collect_distinct_periods(self._dated(df).select(PERIOD_COL))
            if self.exists()
            else []
        )

    def periods_holding(self, df: DataFrame) -> list[date] | None:
        """Return the partitions that may contain any key in ``df``, or ``None`` to scan all of them."""
        self._apply_journal()
        if not (self.keys_move and self.exists()):
            return self.periods_of(df)
        with_period_df = self._dated(df)
        return self._filters(with_period_df).periods_to_search(with_period_df)

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new."""
        self._apply_journal()
        self._write(self._dated(df), "append")

    def insert(self, df: DataFrame) -> None:
        """Append only the rows whose keys are not already in the table."""
        self.append(self.unknown(df))

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not currently in the table."""
        self._apply_journal()
        return (
            self._without(df, self._stored_keys(self._dated(df)))
            if self.exists()
            else df
        )

    def upsert(
        self,
        df: DataFrame,
        order_by: Sequence[str] = (),
        replacing: DataFrame | None = None,
    ) -> None:
        """Insert the rows, replacing all existing rows with matching keys.

        With ``order_by``, keep only the latest row per key by those columns, preferring the incoming row
        on a tie. Use ``replacing`` to list the keys to replace when some may have no rows in ``df``.
        """
        df = self._dated(self._newest(df, order_by))
        self._apply_journal()
        if self.exists():
            df = materialize(df)
            source_df = df if replacing is None else self._dated(replacing)
            existing_keys_df = self._stored_keys(source_df).withColumnRenamed(
                PERIOD_COL, "_former"
            )
            matched_df = materialize(
                self._keyed(source_df)
                .select("_key", PERIOD_COL)
                .distinct()
                .join(existing_keys_df, "_key")
            )
            if affected_periods := _collect_distinct_periods(
                matched_df.select(explode(array(PERIOD_COL, "_former")))
            ):
                self._rewrite(
                    affected_periods,
                    df.filter(col(PERIOD_COL).isin(affected_periods)),
                    matched_df,
                    order_by,
                )
                df = df.filter(~col(PERIOD_COL).isin(affected_periods))
        self._write(df, "append")

    def _rewrite(
        self,
        periods: list[date],
        df: DataFrame,
        matched_df: DataFrame,
        order_by: Sequence[str],
    ) -> None:
        existing_df = self.read(df.schema, periods)
        if order_by:
            combined_df = df.withColumn("_is_new", lit(True)).unionByName(
                existing_df.withColumn("_is_new", lit(False))
            )
            merged_df = self._newest(combined_df, [*order_by, "_is_new"]).drop(
                "_is_new"
            )
        else:
            merged_df = df.unionByName(self._without(existing_df, matched_df))
        # Add a marker row per partition so that the journal also records partitions that end up empty.
        markers_df = create_single_partition_df(
            self.spark,
            [(period, False) for period in periods],
            f"{PERIOD_COL} date, _is_row boolean",
        )
        journal_df = merged_df.withColumn("_is_row", lit(True)).unionByName(
            markers_df, allowMissingColumns=True
        )
        write_result(journal_df, self.folder, f"{self.name}.journal")
        files.set_flag(self.spark, f"{self.path}.pending", True)
        self._apply_journal()

    def _apply_journal(self) -> None:
        if not files.is_flag_set(self.spark, f"{self.path}.pending"):
            return
        journal_df = self.spark.read.parquet(f"{self.path}.journal")
        df = journal_df.filter("_is_row").drop("_is_row")
        self._write(df, "overwrite")
        for period, _ in (
            journal_df.groupBy(PERIOD_COL)
            .agg(F.max("_is_row").alias("filled"))
            .filter("NOT filled")
            .collect()
        ):
            for name, empty_df, file_format in self._copies(df.limit(0)):
                write_result(
                    empty_df.drop(PERIOD_COL),
                    self.folder,
                    f"{name}/{PERIOD_COL}={period}",
                    file_format,
                )
        files.set_flag(self.spark, f"{self.path}.pending", False)

    def _copies(self, df: DataFrame) -> list[tuple[str, DataFrame, str]]:
        """Return the write targets. The key copy goes first so that it covers every stored row after a failure."""
        main_target = (self.name, df, self.file_format)
        if self.keys_move and self.file_format != "parquet":
            return [
                (f"{self.name}.keys", df.select(*self.keys, PERIOD_COL), "parquet"),
                main_target,
            ]
        return [main_target]

    def _write(self, df: DataFrame, mode: str) -> None:
        with self._filters(df).following_a_write() if self.keys_move else nullcontext():
            for name, output_df, file_format in self._copies(df):
                writer = (
                    output_df.hint("rebalance", PERIOD_COL)
                    .write.partitionBy(PERIOD_COL)
                    .options(**FORMAT_OPTIONS)
                )
                writer.save(
                    f"{self.folder}/{name}",
                    file_format,
                    mode,
                    partitionOverwriteMode="dynamic",
                )

    def _filters(self, df: DataFrame) -> KeyBloomFilters:
        return KeyBloomFilters(
            self.spark,
            self.folder,
            self._copies(df)[0][0],
            df.select(*self.keys, PERIOD_COL).schema,
        )

    def _stored_keys(self, df: DataFrame) -> DataFrame:
        """Return ``_key, period`` for the existing rows that could match a key in ``df``."""
        if self.keys_move:
            bloom_filters = self._filters(df)
            existing_df = bloom_filters.keys(bloom_filters.periods_to_search(df))
        else:
            existing_df = self.read(
                df.select(*self.keys, PERIOD_COL).schema, self.periods_of(df)
            )
        return self._keyed(existing_df).select("_key", PERIOD_COL).distinct()

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            PERIOD_COL, expr(f"coalesce({self.period}, DATE'1970-01-01')")
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add a ``_key`` join key. Wrapping the key columns in a struct makes equality null-safe."""
        return df.withColumn("_key", struct(*self.keys))

    def _without(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return (
            self._keyed(df)
            .join(keys_df.select("_key"), "_key", "left_anti")
            .drop("_key")
        )

    def _newest(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        if not order_by:
            return df
        latest_row = max_by(struct(*df.columns), struct(*order_by))
        return df.groupBy(*self.keys).agg(latest_row.alias("_row")).select("_row.*")


def _collect_distinct_periods(periods_df: DataFrame) -> list[date]:
    return [period for (period,) in periods_df.distinct().collect()]
