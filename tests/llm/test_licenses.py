"""Test licence scanning against a brute-force word search and on modified notices."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tidemark.errors import InputError
from tidemark.llm import queries
from tidemark.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from tidemark.llm.licenses import build_license_index, scan_licenses

LICENSE_NAME_WORDS = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def scan_license_scores(spark, texts) -> list[dict[str, float]]:
    docs_df = documents(spark, texts)
    scanned_rows = scan_licenses(docs_df, build_license_index(docs_df)).collect()
    return [
        {
            match.label: match.score
            for match in sorted(row.licenses, key=lambda m: m.score)
        }
        for row in scanned_rows
    ]


def test_finds_every_license_name_occurrence(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = [
        "MIT",
        "mit",
        "License",
        "LICENSE",
        "apache",
        "general",
        "Public",
        "licenses",
        "é",
        "MİT",
        "x",
    ]
    random_texts = [
        "".join(
            rng.choice(vocabulary) + rng.choice([" ", "\n", "_", "--", "", " "])
            for _ in range(n)
        )
        for n in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "license mit",
        "public license",
        "MIT License " * 3000,
        generate_text(0, 150_000) + " MIT license",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "licenses", "n_words", "score", "col"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    findings = collect_by_doc_id(queries.license_findings(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (i, label)
            for label, name in LICENSE_NAME_WORDS.items()
            for i in range(len(words))
            if words[i : i + len(name)] == name
        ]
        starts = [i for i, _ in matches]
        labels = sorted({label for _, label in matches})
        row = findings[doc_id]
        assert row[1:6] == (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert (row.labels, row.score) == (row.base_labels, float(bool(matches)))


def test_finds_every_notice_embedded_in_text(spark):
    results = scan_license_scores(
        spark,
        [
            f"{generate_text(1, 40)}\n{notice.text}.\n{generate_text(2, 40)}"
            for notice in NOTICE_TEMPLATES
        ],
    )
    for notice, scores in zip(NOTICE_TEMPLATES, results):
        assert scores[notice.label] == 1 and set(scores) <= {
            notice.label,
            *LICENSE_NAME_WORDS,
        }


def test_edits_lower_score_and_missing_key_phrases_reject_match(spark):
    reworded, other_version, scattered, non_commercial = scan_license_scores(
        spark,
        [
            "Distributed under the terms of the Apache License (Version 2.0)",
            "Licensed under the Apache License, Version 1.1",
            "Apache "
            + generate_text(0, 30)
            + " license "
            + generate_text(1, 30)
            + " version 2.0",
            "Licensed under CC BY-NC 4.0.",
        ],
    )
    assert 0.5 < reworded["apache-2.0"] < 1
    assert (other_version, scattered, non_commercial) == (
        {"apache": 1},
        {},
        {"cc-by-nc-4.0": 1},
    )


def test_index_excludes_common_corpus_words(spark):
    template = LicenseTemplate("own", "the quince and the medlar", ("quince",))
    index = build_license_index(
        documents(spark, ["the cat and the dog"] * 5), [template], rare_share=0.4
    )
    assert index.postings == {"quince": [(0, 1)], "medlar": [(0, 4)]}
    with pytest.raises(InputError, match="not in its template"):
        build_license_index(
            documents(spark, []), [LicenseTemplate("own", "two words", ("other",))]
        )


def test_scan_preserves_rows_without_shuffle(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["MIT License", "MIT License", None], [1, 1, None])
    )
    index = build_license_index(documents(spark, []))
    scanned_df = scan_licenses(docs_df, index)
    assert [
        (row.doc_id, row.n_words, len(row.licenses)) for row in scanned_df.collect()
    ] == [
        (1, 2, 1),
        (1, 2, 1),
        (None, 0, 0),
    ]
    plan = get_physical_plan(scanned_df)
    assert (
        not re.search("Exchange|EvalPython|Arrow|from_json", plan)
        and plan.count("regexp_extract_all") == 1
    )
    assert scan_licenses(documents(spark, []), index).collect() == []
