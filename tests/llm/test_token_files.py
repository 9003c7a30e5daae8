"""Test seekable token files: round trips, partial reads and corruption detection."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir
from tidemark.errors import InputError
from tidemark.llm import queries
from tidemark.llm.seekable import TokenFileReader, TokenFileWriter
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokenizing import HuggingFaceTokenizer, resolve_tokenizer_path
from tidemark.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer(spark) -> HuggingFaceTokenizer:
    return HuggingFaceTokenizer(spark, resolve_tokenizer_path(VOCABULARY_FILE))


def stored(df) -> list[tuple]:
    return sorted(
        (row.start, row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in df.collect()
    )


def build_expected_layout(rows, library_ids) -> list[tuple]:
    start, expected = 0, []
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        expected.append((start, doc_id, [*library_ids(VOCABULARY_FILE, text), 2]))
        start += len(expected[-1][2])
    return expected


def serialize_token_file(frames: list[list[int]], id_bytes: int) -> bytearray:
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, id_bytes)
    for doc_id, token_ids in enumerate(frames):
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return bytearray(stream.getvalue())


def test_edge_cases_round_trip_in_order_for_full_and_partial_reads(
    spark, tokenizer, library_ids, tmp_path
):
    output_dir = str(tmp_path / "token files")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 150_000),
        "twin",
        "twin",
        "no id",
        *(generate_text(seed, 20) for seed in range(40)),
    ]
    doc_ids = [
        2**63 - 1,
        -(2**63),
        *range(9, 0, -1),
        50,
        50,
        None,
        *range(1000, 100, -20),
    ][: len(texts)]
    df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "range", "start", "token_ids"
    )
    manifest = (
        write_token_files(df, output_dir, tokenizer, end_id=2)
        .orderBy("start")
        .collect()
    )
    expected = build_expected_layout(zip(doc_ids, texts), library_ids)
    assert len(manifest) > 1 and stored(read_token_files(spark, output_dir)) == expected

    requested_ids_df = spark.createDataFrame(
        [(50,), (50,), (3,), (None,), (77,), (2**63 - 1,)], "doc_id long"
    )
    assert stored(read_token_files(spark, output_dir, requested_ids_df)) == [
        row for row in expected if row[1] in (3, 50, 2**63 - 1)
    ]

    compressed = b"".join(Path(output_dir, row.file).read_bytes() for row in manifest)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for _, _, tokens in expected for token in tokens
    ]

    # Simulate a failed task by writing an orphan file that is not listed in the manifest.
    Path(output_dir, "tokens-000000-lost.zst").write_bytes(b"cut off")
    assert read_token_files(spark, output_dir).count() == len(expected)
    with pytest.raises(InputError, match="already holds"):
        write_token_files(df, output_dir, tokenizer, end_id=2)


def test_empty_table_writes_empty_manifest(spark, tokenizer, out):
    assert (
        write_token_files(documents(spark, []), out, tokenizer, end_id=2).count() == 0
    )
    assert read_token_files(spark, out).collect() == []


def test_decompresses_only_requested_frames():
    content = serialize_token_file([[1, 2], [0x01020304, 70_000], []], id_bytes=4)
    # Simulate corruption by flipping one bit in the second document's first token ID.
    content[content.index(bytes([4, 3, 2, 1]))] ^= 1
    reader = TokenFileReader(pa.BufferReader(bytes(content)))
    assert [
        token_ids.tolist()
        for _, batch in reader.read(np.array([0, 2]))
        for token_ids in batch
    ] == [[1, 2], []]
    with pytest.raises(InputError, match="document 1 is damaged"):
        list(reader.read(np.array([1])))


@pytest.mark.parametrize("kept", [slice(0), slice(-3), slice(2, None)])
def test_rejects_truncated_file(kept):
    with pytest.raises(InputError, match="seek table"):
        TokenFileReader(
            pa.BufferReader(bytes(serialize_token_file([[1, 2, 3]], id_bytes=2)[kept]))
        )


def test_query_digests_match_reference_tokenizer(spark, library_ids):
    data_dir = get_data_dir("sf0.001")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for start, doc_id, token_ids in build_expected_layout(rows, library_ids)
    ]
    assert sorted(queries.stored_token_digests(spark, data_dir).collect()) == expected
