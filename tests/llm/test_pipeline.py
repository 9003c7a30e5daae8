"""Test the corpus pipeline end to end and stage by stage. The email address used here is fictitious."""

from __future__ import annotations

import zlib

import numpy as np

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tidemark.llm.packing import SequenceLimits, assemble_sequences

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    high_quality_texts = [generate_text(seed, 80 + seed) for seed in range(40)]
    low_quality_texts = [
        generate_text(seed, 80).upper().replace(" ", "!! ") for seed in range(40, 50)
    ] + [None, "", "", None]
    unknown_lang_text = generate_text(0, 100, "жи ву ло да ст не гу пя ры ще")
    texts = [
        *high_quality_texts,
        *low_quality_texts,
        unknown_lang_text,
        high_quality_texts[0],
        replace_random_words(high_quality_texts[1], 0, 1),
        f"{generate_text(60, 100)} kim@example.com {generate_text(61, 9)}",
    ]
    rows = [
        (doc_id, text, "aa" if doc_id < 30 else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(doc_id < len(high_quality_texts)))
        for doc_id in range(len(high_quality_texts) + len(low_quality_texts))
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.createDataFrame(
        [*rows, rows[2], (None, generate_text(70, 100), None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    docs_df = with_conflicting_columns(
        docs_df,
        "document",
        "quality_score",
        "lang_pred",
        "class_id",
        "pii_kinds",
        "offset",
    )
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        rows_by_stage[name] = docs_df.orderBy("doc_id").collect()
        assert name == "packing" or (
            docs_df.dtypes == input_dtypes
            and {row[5:] for row in rows_by_stage[name]} == {("clutter",) * 9}
        )

    ids_by_stage = {
        name: [row.doc_id for row in stage_rows]
        for name, stage_rows in rows_by_stage.items()
    }
    assert ids_by_stage["quality"] == [None, 0, 1, 2, *range(2, 40), 54, 55, 56, 57]
    assert ids_by_stage["language"] == [None, 0, 1, 2, *range(2, 40), 55, 56, 57]
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["personal_data"]
        == ids_by_stage["packing"]
        == [*range(40), 57]
    )
    *clean_rows, pii_row = rows_by_stage["personal_data"]
    assert [
        row.text for row in clean_rows
    ] == high_quality_texts and pii_row.n_chars == len(pii_row.text)
    assert "@example.com" in pii_row.text and "kim@" not in pii_row.text


def test_packed_tokens_survive_parquet_round_trip(spark, out, library_ids):
    texts = [None, generate_text(0, 3000), generate_text(1, 40), generate_text(2, 300)]
    corpus_pipeline.pack_sequences(spark, documents(spark, texts), "").write.parquet(
        out
    )
    packed_df = spark.read.parquet(out)
    assembled = assemble_sequences(packed_df, SequenceLimits()).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4") for row in assembled
    }
    reconstructed = [[] for _ in texts]
    for chunk in packed_df.orderBy("start").collect():
        token_ids = sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
        assert zlib.crc32(token_ids) == chunk.ids_crc32
        reconstructed[chunk.doc_id] += token_ids.tolist()
    assert reconstructed == [
        [*library_ids("byte_bpe_50k.json", text), 1] for text in texts
    ]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and "sequence_id" in result_df.columns


def test_pipeline_handles_edge_case_texts_without_labels_or_languages(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    docs_df = spark.createDataFrame(
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, None)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_doc_ids == set(range(len(texts))) - {texts.index("")}
