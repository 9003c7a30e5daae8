"""Read directories of CSV files with per-file headers, line by line to support files of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    shiftrightunsigned,
    substring_index,
    xxhash64,
)

from tidemark.functions import sql
from tidemark.functions.delimited import has_unclosed_quote, split_fields
from tidemark.operators.joins import join_lookup
from tidemark.operators.uploads import Uploads
from tidemark.operators.windows import SkewAwareWindow, running_max, running_sum
from tidemark.runtime import materialize
from tidemark.sources import files

_STRIP_TRAILING_CR_SQL = r"regexp_replace({}, '\r\\z', '')"


def read_csv_files(
    spark: SparkSession, location: str, in_subfolders: bool = False
) -> Uploads:
    """Read the ``*.csv`` files at a location, including empty ones, using each path's hash as ``upload_id``.

    Records are assigned a ``row_id`` and checkpointed, so overwriting a file later doesn't affect a
    running job. Only files with multiline quoted fields are shuffled.
    """
    read_options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": in_subfolders}
    scan_df = spark.read.text(location, lineSep="\n", **read_options)
    lines_df = scan_df.select(
        _upload_id_from_path("_metadata.file_path"),
        col("_metadata.file_block_start").alias("block"),
        "value",
    )
    records_df = lines_df.withColumn(
        "record", expr(_STRIP_TRAILING_CR_SQL.format("value"))
    ).filter("record != ''")
    records_df = records_df.select(
        "upload_id", "block", monotonically_increasing_id().alias("place"), "record"
    )
    multiline_files_df = materialize(
        lines_df.filter(has_unclosed_quote(col("value"))).groupBy("upload_id").count()
    )
    if not multiline_files_df.isEmpty():
        unmerged_df = join_lookup(
            lines_df.withColumn("line", monotonically_increasing_id()),
            multiline_files_df,
            ["upload_id"],
        )
        single_line_df = (
            join_lookup(records_df, multiline_files_df, ["upload_id"], "left")
            .filter("count IS NULL")
            .drop("count")
        )
        records_df = single_line_df.unionByName(
            _merge_multiline_records(materialize(unmerged_df))
        )
    records_df = materialize(
        records_df.withColumn("row_id", monotonically_increasing_id())
    )

    # `place` values are consecutive within a block (the file split read by one task).
    blocks_df = records_df.groupBy("upload_id", "block").agg(
        *sql.to_aliased_columns(first="min(place)", size="count(*)")
    )
    offset = F.sum("size").over(Window.partitionBy("upload_id").orderBy("block")) - col(
        "size"
    )
    numbered_df = join_lookup(
        records_df, blocks_df.withColumn("before", offset), ["upload_id", "block"]
    ).selectExpr(
        "upload_id", "before + (place - first) AS record_no", "record", "row_id"
    )
    headers_df = numbered_df.filter("record_no = 0").select(
        "upload_id", split_fields(col("record")).alias("header_columns")
    )
    files_df = _list_uploads(
        spark.read.load(location, "binaryFile", **read_options)
    ).join(headers_df, "upload_id", "left")
    files_df = files_df.withColumn(
        "header_columns", coalesce("header_columns", array())
    )
    return Uploads(materialize(files_df), numbered_df.filter("record_no > 0"))


def with_content_based_ids(uploads: Uploads) -> Uploads:
    """Include a content hash in each ``upload_id`` so that a file whose content changes counts as a new upload."""
    hashes_df = uploads.records.groupBy("upload_id").agg(
        bit_xor(xxhash64("record_no", "record")).alias("content")
    )
    new_id = shiftrightunsigned(xxhash64("upload_id", "header_columns", "content"), 1)
    files_df = materialize(
        uploads.files.join(hashes_df, "upload_id", "left").withColumn("content", new_id)
    )
    records_df = join_lookup(
        uploads.records.drop("row_id"),
        files_df.select("upload_id", "content"),
        ["upload_id"],
    )
    return Uploads(
        *(
            df.withColumn("upload_id", col("content")).drop("content")
            for df in (files_df, records_df)
        )
    )


def _upload_id_from_path(uri_col: str) -> Column:
    return shiftrightunsigned(xxhash64(regexp_replace(uri_col, ":/+", ":/")), 1).alias(
        "upload_id"
    )


def _list_uploads(scan_df: DataFrame) -> DataFrame:
    name = substring_index("path", "/", -1)
    mtime = col("modified_at")
    return files.list_scan_files(scan_df).select(
        _upload_id_from_path("uri"), name.alias("file_name"), mtime.alias("uploaded_at")
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records where quoted fields span lines, without processing a whole file in one task.

    Each line preserves, toggles or resets the in-quotes state. The state after a line is therefore
    determined by the most recent reset and the number of toggles since.
    """
    opens_quote, stays_quoted = (
        has_unclosed_quote(concat(lit(prefix), "value")) for prefix in ("", '"')
    )
    state_reset_sql = "if(opens = stays, struct(block, line, opens != (flips % 2 = 1) AS inside), NULL)"
    in_quotes_sql = "(coalesce(settled.inside, false) != (flips % 2 = 1))"
    ends_record_sql = (
        f"int(NOT {in_quotes_sql} AND {_STRIP_TRAILING_CR_SQL.format('value')} != '')"
    )
    line_states_df = (
        SkewAwareWindow.of(
            lines_df.withColumns({"opens": opens_quote, "stays": stays_quoted}),
            ["upload_id"],
            ["block", "line"],
        )
        .add(flips=running_sum(expr("int(opens AND NOT stays)")))
        .add(settled=running_max(expr(state_reset_sql)))
        .add(ended=running_sum(expr(ends_record_sql)))
        .rows.filter(f"{in_quotes_sql} OR {ends_record_sql} = 1")
    )
    record_sql = (
        r"array_join(sort_array(collect_list(struct(block, line, value))).value, '\n')"
    )
    by_record = line_states_df.groupBy(
        "upload_id", expr(f"ended - {ends_record_sql} AS place")
    )
    return by_record.agg(
        *sql.to_aliased_columns(
            record=_STRIP_TRAILING_CR_SQL.format(record_sql), block="0L"
        )
    ).orderBy("upload_id", "place")
