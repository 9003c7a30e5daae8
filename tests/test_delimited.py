"""Tests for parsing CSV text stored in a column, using ``csv.reader`` as the reference."""

from __future__ import annotations

import csv
import io
import random

import pyarrow.parquet as pq
from pyspark.sql.functions import col, transform

from tests.support import get_data_dir
from tidemark.functions.delimited import split_data_records, parse_header, split_fields
from tidemark.runtime import create_single_partition_df
from tidemark.sources.tables import table_path


def split(spark, texts):
    text_col = col("text")
    files_df = create_single_partition_df(
        spark, [(text,) for text in texts], "text string"
    )
    parsed = files_df.select(
        parse_header(text_col), transform(split_data_records(text_col), split_fields)
    ).collect()
    return [[header, *records] if header else records for header, records in parsed]


def read(text):
    lines = io.StringIO((text or "").removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [record for record in csv.reader(lines) if record]


def test_random_files_match_csv_reader(spark):
    rng = random.Random(11)
    tokens = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "$1",
        "\N{LINE SEPARATOR}",
        "",
    ]

    def generate_csv_text():
        buffer = io.StringIO()
        alphabet = tokens[: rng.choice([3, len(tokens)])]
        for _ in range(rng.randrange(5)):
            writer_options = {
                "quoting": rng.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
            }
            record = [
                "".join(rng.choices(alphabet, k=rng.randrange(4)))
                for _ in range(rng.randrange(5))
            ]
            csv.writer(
                buffer, lineterminator=rng.choice(["\n", "\r\n"]), **writer_options
            ).writerow(record)
        return (
            rng.choice(["", "\N{BYTE ORDER MARK}"])
            + buffer.getvalue()
            + rng.choice(["", "last", '5" disk,x'])
        )

    texts = [generate_csv_text() for _ in range(1500)]
    assert split(spark, texts) == list(map(read, texts))


def test_sample_uploads_match_csv_reader(spark):
    texts = pq.read_table(table_path(get_data_dir("sf0.1"), "csv_uploads"))[
        "file_text"
    ].to_pylist()
    assert split(spark, texts) == list(map(read, texts))


def test_parses_very_long_fields_and_records(spark):
    text = (
        'note\n"'
        + 'line, ""quoted""\n' * 50_000
        + '"\n'
        + '"x",' * 50_000
        + "\nlone\rreturn"
    )
    ((_, long_field, many_fields, last_record),) = split(spark, [text])
    assert long_field == ['line, "quoted"\n' * 50_000]
    assert (many_fields, last_record) == (["x"] * 50_000 + [""], ["lone\rreturn"])
