"""File and path utilities built on the same Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    regexp_replace,
    shiftrightunsigned,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tidemark.runtime import create_single_partition_df


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI that resolves the same way on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a path or glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(path) or ())


def modified_at(spark: SparkSession, location: str) -> datetime:
    file_system, path = _resolve_hadoop_path(spark, location)
    return datetime.fromtimestamp(
        file_system.getFileStatus(path).getModificationTime() / 1000, timezone.utc
    )


def exists(spark: SparkSession, location: str) -> bool:
    return count_glob_matches(spark, location) > 0


def is_directory(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isDirectory()


def set_flag(spark: SparkSession, location: str, is_set: bool) -> None:
    """Write a flag file that contains one byte when set and is empty when cleared."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.writeBytes("1" if is_set else "")


def is_flag_set(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).getLen() > 0


def has_files_with_extension(
    spark: SparkSession, location: str, extension: str
) -> bool:
    """Return whether the location is a file with this extension or a directory containing one."""
    location = location.rstrip("/")
    return location.endswith(f".{extension}") or exists(
        spark, f"{location}/*.{extension}"
    )


def detect_format(spark: SparkSession, location: str, *extensions: str) -> str | None:
    """Return the first of ``extensions`` found at the location, falling back to any match in its subdirectories."""

    def iter_extensions() -> Iterator[str]:
        yield from (
            extension
            for extension in extensions
            if has_files_with_extension(spark, location, extension)
        )
        file_system, pattern = _resolve_hadoop_path(spark, location)
        for status in file_system.globStatus(pattern) or ():
            file_iterator = file_system.listFiles(status.getPath(), True)
            while file_iterator.hasNext():
                yield file_iterator.next().getPath().getName().rpartition(".")[2]

    return next(
        (extension for extension in iter_extensions() if extension in extensions), None
    )


def escape_glob(uri: str) -> str:
    """Decode a URI and escape its glob metacharacters so that Spark readers match only that file."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


def to_glob_pattern(location: str) -> str:
    """Convert a location to a glob pattern, the only form in which a file stream accepts a single file."""
    parent, separator, name = location.rstrip("/").rpartition("/")
    return (
        location if re.search(r"[*?\[{,]", name) else f"{parent}{separator}{{{name}}}"
    )


def stream_reader(
    spark: SparkSession,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int | None = None,
) -> DataStreamReader:
    """Create a file stream reader that also picks up files with old modification times, such as restored ones."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_trigger:
        return reader.option("maxFilesPerTrigger", files_per_trigger)
    return (
        reader.option("maxBytesPerTrigger", bytes_per_trigger)
        if bytes_per_trigger
        else reader
    )


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return ``uri, path, modified_at, n_bytes`` for every file in a ``binaryFile`` scan, without opening any.

    Scans skip empty files, so their metadata is fetched from the file system individually.
    """
    spark = scan_df.sparkSession
    normalized_uri = regexp_replace("uri", ":/+", ":/").alias("place")
    nonempty_df = scan_df.select(
        "_metadata.file_path", "path", "modificationTime", "length"
    )
    nonempty_df = nonempty_df.toDF("uri", "path", "modified_at", "n_bytes")
    all_files_df = create_single_partition_df(
        spark, [(uri,) for uri in scan_df.inputFiles()], "uri string"
    ).select("uri", normalized_uri)
    empty_files = [
        (
            uri,
            _resolve_hadoop_path(spark, unquote(uri))[1].toString(),
            modified_at(spark, unquote(uri)),
            0,
        )
        for _, uri in all_files_df.join(
            nonempty_df.select(normalized_uri), "place", "left_anti"
        ).collect()
    ]
    return nonempty_df.union(
        create_single_partition_df(
            spark,
            empty_files,
            "uri string, path string, modified_at timestamp, n_bytes bigint",
        )
    )


def list_whole_files(spark: SparkSession, location: str, name_glob: str) -> DataFrame:
    """List the files :func:`read_whole_files` reads, plus empty ones, with ``uri`` and ``n_bytes`` instead of text."""
    return list_scan_files(_scan_binary_files(spark.read, location, name_glob)).select(
        *_file_metadata_columns(), "modified_at", "n_bytes", "uri"
    )


def read_whole_files(
    reader: DataFrameReader | DataStreamReader,
    location: str | list[str],
    name_glob: str,
) -> DataFrame:
    """Recursively read matching files as ``file_id, folder, file_name, modified_at, file_text``.

    ``file_id`` is a hash of the path, so it is stable across runs.
    """
    text = make_valid_utf8(col("content").cast("string")).alias("file_text")
    return _scan_binary_files(reader, location, name_glob).select(
        *_file_metadata_columns(), col("modificationTime").alias("modified_at"), text
    )


def _scan_binary_files(
    reader: DataFrameReader | DataStreamReader,
    location: str | list[str],
    name_glob: str,
) -> DataFrame:
    return (
        reader.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(pathGlobFilter=name_glob, recursiveFileLookup=True)
        .load(location)
    )


def _file_metadata_columns() -> list[Column]:
    return [
        shiftrightunsigned(xxhash64("path"), 1).alias("file_id"),
        regexp_replace("path", r"\Afile:|/[^/]*\z", "").alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
    ]
