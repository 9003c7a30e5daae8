"""Tests for feature vector encoding and its physical plan."""

from __future__ import annotations

import re

from tests.support import get_physical_plan
from tidemark.operators.encoding import Encoding


def test_encoding_uses_whole_stage_codegen_and_nulls_set_no_indicator(spark):
    df = spark.range(4).selectExpr(
        "id AS tenure", "array('', 'b', NULL, 'c')[int(id)] AS plan"
    )
    encoded_df = Encoding(("tenure",), (("plan", ""), ("plan", "b"))).with_vector(df)
    vectors = [row.features.toArray().tolist() for row in encoded_df.collect()]
    assert vectors == [[0, 1, 0], [1, 0, 1], [2, 0, 0], [3, 0, 0]]
    # An asterisk marks the plan operators that use whole-stage code generation.
    assert set(re.findall(r"(\* )?Project \(", get_physical_plan(encoded_df))) == {"* "}
