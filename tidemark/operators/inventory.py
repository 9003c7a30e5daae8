"""Which keys and JSON types a collection of documents holds, without a declared schema.

Documents are VARIANT values and are walked level by level, inside their own rows. Those of one
shape are then counted together, so only the few different shapes are shuffled and taken apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, from_json

from tidemark.functions import sql
from tidemark.operators.reshape import union_all
from tidemark.runtime import materialize

# The levels that one job walks. Documents that nest deeper go through further jobs.
LEVELS_PER_PASS = 4

_OBJECTS_SCHEMA = "array<struct<prefix: string, holds_data: boolean, value: variant>>"
_JSON_TYPE_SQL = """CASE left(coalesce(schema_of_variant(entry.value), 'VOID'), 4)
    WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array' WHEN 'STRI' THEN 'string'
    WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""
_SUMMARY_AGGREGATES = {
    "n_files": "sum(n_files)",
    "first_seen": "min(first_seen)",
    "last_seen": "max(last_seen)",
}


def build_key_inventory(
    documents: DataFrame, keys: Sequence[str], data_sections: Sequence[str] = ()
) -> DataFrame:
    """``keys, key_path, json_type, n_files, file_share, first_seen, last_seen`` of each group of documents.

    Rows have a ``modified_at``, and a JSON object as the VARIANT ``document``. Every member counts, at
    any depth and once per document; arrays aren't entered. A path joins the keys from the top with
    dots. Keys directly inside one of the ``data_sections`` are data, and are written ``*``.
    """
    walking = documents.selectExpr(
        *keys,
        "1L AS n_files",
        "modified_at AS first_seen",
        "modified_at AS last_seen",
        "cast(array() AS array<string>) AS found",
        "array(struct('' AS prefix, false AS holds_data, document AS value)) AS objects",
    )
    finished = []
    while not finished or not walking.isEmpty():
        for _ in range(LEVELS_PER_PASS):
            walking = _expand_next_level(walking, data_sections)
        # Variants can't be grouped by. Few documents have objects left, and these wait as text.
        alike = walking.groupBy(
            *keys,
            *sql.to_aliased_columns(found="sort_array(found)", rest="to_json(objects)"),
        )
        shapes = materialize(alike.agg(*sql.to_aliased_columns(**_SUMMARY_AGGREGATES)))
        finished.append(shapes.filter("rest = '[]'"))
        walking = shapes.filter("rest != '[]'").withColumn(
            "objects", from_json("rest", _OBJECTS_SCHEMA)
        )

    shapes = union_all(finished)
    sizes = shapes.groupBy(*keys).agg(F.sum("n_files").alias("size"))
    members = (
        shapes.withColumn("member", explode("found"))
        .groupBy(*keys, "member")
        .agg(*sql.to_aliased_columns(**_SUMMARY_AGGREGATES))
    )
    return members.join(sizes, list(keys)).selectExpr(
        *keys,
        "substr(member, instr(member, ':') + 1) AS key_path",
        "substring_index(member, ':', 1) AS json_type",
        "n_files",
        "n_files / size AS file_share",
        "first_seen",
        "last_seen",
    )


def _expand_next_level(walking: DataFrame, data_sections: Sequence[str]) -> DataFrame:
    """Add the members of the ``objects`` to ``found``, as ``type:path``. Those that are objects come next."""
    is_section = " OR ".join(
        ["false", *(f"entry.key = {sql.literal_sql(name)}" for name in data_sections)]
    )
    member = sql.struct_sql(
        path="parent.prefix || if(parent.holds_data, '*', entry.key)",
        json_type=_JSON_TYPE_SQL,
        holds_data=f"NOT parent.holds_data AND ({is_section})",
        value="entry.value",
    )
    entries = "map_entries(cast(parent.value AS map<string, variant>))"
    members = f"flatten(transform(objects, parent -> transform({entries}, entry -> {member})))"
    entered = sql.struct_sql(
        prefix="one.path || '.'", holds_data="one.holds_data", value="one.value"
    )
    step = sql.columns(
        found="array_union(found, transform(members, one -> one.json_type || ':' || one.path))",
        objects=f"transform(filter(members, one -> one.json_type = 'object'), one -> {entered})",
    )
    return (
        walking.withColumn("members", expr(members)).withColumns(step).drop("members")
    )
