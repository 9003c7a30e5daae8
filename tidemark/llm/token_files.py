"""Store a tokenized corpus as seekable Zstandard files, with random access to individual documents.

Each file holds a ``doc_id`` range in ascending order, in the format described in
:mod:`tidemark.llm.seekable`. A Parquet manifest lists the files. Every task attempt writes to a unique
file name, and only files from attempts that Spark accepted are added to the manifest. A failed or
retried task therefore leaves at most an orphan file, and a directory without a manifest is incomplete.

The directory can be on any file system accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemark.errors import InputError
from tidemark.llm.arrays import iter_sorted_groups, to_list_array, sizes_to_offsets
from tidemark.llm.frames import (
    select_texts_with_id,
    find_range_index,
    compute_range_boundaries,
)
from tidemark.llm.seekable import TokenFileReader, TokenFileWriter
from tidemark.llm.tokenizing import (
    HuggingFaceTokenizer,
    serialize_token_ids,
    encode_in_slices,
)
from tidemark.runtime import create_single_partition_df
from tidemark.sources.files import exists, qualify_path

MANIFEST_SCHEMA = (
    "file string, first_doc_id long, n_documents long, n_tokens long, start long"
)
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_token_files(
    documents: DataFrame,
    directory: str,
    tokenizer: HuggingFaceTokenizer,
    end_id: int,
    text_bytes_per_file: int = 1 << 28,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, write the token files and return the manifest.

    A null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` can't be looked up
    and are dropped. Rows with duplicate ids are all stored, ordered by text. Empty input gives an
    empty manifest. Other columns are ignored. Raises :class:`InputError` if a manifest already exists.
    """
    spark = documents.sparkSession
    if exists(spark, f"{directory}/manifest"):
        raise InputError(f"{directory} already holds token files")
    texts = select_texts_with_id(documents)
    boundaries = compute_range_boundaries(texts, text_bytes_per_file)
    uri = qualify_path(spark, directory)
    id_bytes = 2 if max(tokenizer.vocabulary_size - 1, end_id) < 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for range_index, range_batches in iter_sorted_groups(batches, "range"):
            encode = encode or tokenizer.open(end_id)
            file_system, path = FileSystem.from_uri(uri)
            file_system.create_dir(path)
            file_name = f"tokens-{range_index:06}-{uuid.uuid4().hex}.zst"
            n_documents = 0
            n_tokens = 0
            with file_system.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=1 << 20
            ) as stream:
                writer = TokenFileWriter(stream, id_bytes)
                for batch in range_batches:
                    doc_ids = batch["doc_id"].to_numpy().tolist()
                    for first_row, token_ids in encode_in_slices(encode, batch["text"]):
                        values, offsets = (
                            token_ids.values.to_numpy(),
                            token_ids.offsets.to_numpy(),
                        )
                        for row in range(len(token_ids)):
                            writer.add(
                                doc_ids[first_row + row],
                                values[offsets[row] : offsets[row + 1]],
                            )
                        n_documents, n_tokens = n_documents + len(
                            token_ids
                        ), n_tokens + len(values)
                writer.finish()
            yield pa.record_batch(
                [[range_index], [file_name], [n_documents], [n_tokens]],
                ["range", "file", "rows", "tokens"],
            )

    texts_with_range = texts.withColumn(
        "range", find_range_index(col("doc_id"), boundaries)
    )
    sorted_df = texts_with_range.repartitionById(
        max(1, len(boundaries)), "range"
    ).sortWithinPartitions("doc_id", "text")
    written_files = sorted(
        sorted_df.mapInArrow(
            write_partition, "range long, file string, rows long, tokens long"
        ).collect()
    )
    token_offsets = accumulate((file.tokens for file in written_files), initial=0)
    rows = [
        (file.file, boundaries[file.range], file.rows, file.tokens, start)
        for file, start in zip(written_files, token_offsets)
    ]
    create_single_partition_df(spark, rows, MANIFEST_SCHEMA).write.parquet(
        f"{directory}/manifest"
    )
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest, which has one row per file. ``start`` is the number of tokens in all preceding files."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{directory}/manifest")


def read_token_files(
    spark: SparkSession, directory: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, token_ids`` for all documents, or for each ``doc_id`` in ``doc_ids_df``.

    ``start`` is the number of tokens in all preceding documents, and ``token_ids`` holds little-endian
    unsigned 32-bit integers. Only the frames of requested documents are fetched and decompressed; null,
    duplicate and unknown ids are ignored. A corrupt frame fails the job.
    """
    manifest = read_manifest(spark, directory)
    uri = qualify_path(spark, directory)
    boundaries = sorted(
        row.first_doc_id for row in manifest.select("first_doc_id").collect()
    )
    files = manifest.select(
        "file",
        "start",
        find_range_index(col("first_doc_id"), boundaries).alias("range"),
    )
    if doc_ids_df is None:
        requests = files.withColumn("doc_id", lit(None).cast("long"))
    else:
        distinct_ids = (
            doc_ids_df.select(col("doc_id").cast("long").alias("doc_id"))
            .dropna()
            .distinct()
        )
        requests = distinct_ids.withColumn(
            "range", find_range_index(col("doc_id"), boundaries)
        ).join(files, "range")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, range_batches in iter_sorted_groups(batches, "range"):
            first_batch = next(range_batches)
            file_system, path = FileSystem.from_uri(uri)
            with file_system.open_input_file(
                f"{path}/{first_batch['file'][0]}"
            ) as file:
                reader = TokenFileReader(file)
                is_requested = np.full(
                    len(reader.doc_ids), first_batch["doc_id"].null_count > 0
                )
                for batch in chain([first_batch], range_batches):
                    is_requested |= np.isin(
                        reader.doc_ids, batch["doc_id"].drop_null().to_numpy()
                    )
                yield from _read_document_batches(
                    reader,
                    np.flatnonzero(is_requested),
                    first_batch["start"][0].as_py(),
                )

    sorted_df = requests.repartitionById(
        max(1, len(boundaries)), "range"
    ).sortWithinPartitions("range")
    return sorted_df.mapInArrow(read_partition, DOCUMENTS_SCHEMA)


def _read_document_batches(
    reader: TokenFileReader, frame_indices: np.ndarray, file_start: int
) -> Iterator[pa.RecordBatch]:
    for batch_indices, token_ids in reader.read(frame_indices):
        sizes = np.array(list(map(len, token_ids)))
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[batch_indices],
                "start": file_start + reader.token_starts[batch_indices],
                "n_tokens": sizes,
                "token_ids": serialize_token_ids(
                    to_list_array(np.concatenate(token_ids), sizes_to_offsets(sizes))
                ),
            }
        )
