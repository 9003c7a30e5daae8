"""Save and load training profiles.

A profile is stored either as the tables ``profile_numeric`` and ``profile_categories``, or as nested JSON:

    {"metadata": {"n_samples", "n_features", "timestamp"},
     "numeric_features": {name: {"mean", "std", "min", "max", "q25", "q50", "q75", "sketch"}},
     "categorical_features": {name: {"unique_values", "value_counts", "proportions", "n_unique"}}}

The sketch is optional and Base64-encoded.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    lit,
    map_from_arrays,
    map_from_entries,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from tidemark.customers import CATEGORICAL
from tidemark.errors import ProfileNotFoundError
from tidemark.functions.times import format_utc_time
from tidemark.operators.profile import (
    MAX_LISTED_CATEGORIES,
    CategoryStats,
    NumericStats,
    Profile,
)
from tidemark.runtime import materialize, run_concurrently
from tidemark.sources import files
from tidemark.sources.sinks import write_result
from tidemark.sources.tables import read_table, table_path

PROFILE_DIR = "profile"
ENTRIES_PER_DOCUMENT = 100_000

_NUMERIC_KEYS = [field.removesuffix("_value") for field in NumericStats._fields]
_DOCUMENT_SCHEMA = f"""
    metadata struct<n_samples: bigint>,
    numeric_features map<string, struct<{", ".join(f"{key}: double" for key in _NUMERIC_KEYS)}, sketch: binary>>,
    categorical_features map<string, struct<
        value_counts: map<string, bigint>, proportions: map<string, double>>>"""


def save_profile(profile_df: DataFrame, folder: str) -> None:
    """Write a profile table as nested JSON to ``folder/profile``.

    Writes a single document unless the number of categories requires splitting it into several.
    """
    n_entries, n_samples, n_features = profile_df.agg(
        count("*"), F.max("n_samples"), size(collect_set("feature"))
    ).first()
    n_documents = max(math.ceil(n_entries / ENTRIES_PER_DOCUMENT), 1)
    stats = struct(
        *(
            col(field).alias(key)
            for field, key in zip(NumericStats._fields, _NUMERIC_KEYS)
        ),
        "sketch",
    )
    category_entries = sort_array(
        collect_list(struct("category", "n_rows", "proportion"))
    )
    categories = struct(
        category_entries["category"].alias("unique_values"),
        map_from_arrays(category_entries["category"], category_entries["n_rows"]).alias(
            "value_counts"
        ),
        map_from_arrays(
            category_entries["category"], category_entries["proportion"]
        ).alias("proportions"),
        F.max("n_unique").alias("n_unique"),
    )
    metadata = struct(
        lit(n_samples or 0).alias("n_samples"),
        lit(n_features).alias("n_features"),
        format_utc_time("current_timestamp()").alias("timestamp"),
    )
    sections = (
        map_from_entries(
            collect_list(when(col("kind") == kind, struct("feature", kind)))
        ).alias(f"{kind}_features")
        for kind in ("numeric", "categorical")
    )
    documents_df = (
        profile_df.withColumn("document_no", pmod(F.hash("category"), n_documents))
        .repartition(n_documents, "document_no")
        .groupBy("document_no", "kind", "feature")
        .agg(first(stats).alias("numeric"), categories.alias("categorical"))
        .groupBy("document_no")
        .agg(metadata.alias("metadata"), *sections)
    )
    write_result(documents_df.drop("document_no"), folder, PROFILE_DIR, "json")


def load_profile(spark: SparkSession, location: str) -> Profile:
    """Load a profile of any size from a directory or a JSON file.

    If the metadata has no training row count, it is derived from the first categorical feature's counts.
    """
    json_path = location if location.endswith(".json") else f"{location}/{PROFILE_DIR}"
    if files.exists(spark, json_path):
        tables = _flatten_documents(
            spark.read.json(
                json_path, _DOCUMENT_SCHEMA, multiLine=json_path == location
            )
        )
    elif all(
        files.exists(spark, table_path(location, f"profile_{suffix}"))
        for suffix in ("numeric", "categories")
    ):
        tables = [
            read_table(spark, location, name)
            for name in ("profile_numeric", "profile_categories")
        ]
    else:
        raise ProfileNotFoundError(f"There is no training profile at {location}")

    numeric_df, categories_df, *metadata_dfs = tables
    bounded_dfs = [
        numeric_df,
        categories_df.limit(MAX_LISTED_CATEGORIES + 1),
        *(df.limit(1) for df in metadata_dfs),
    ]
    numeric_rows, category_rows, *metadata_results = run_concurrently(
        spark, *(df.collect for df in bounded_dfs)
    )
    if not numeric_rows and not category_rows:
        raise ProfileNotFoundError(
            f"The training profile at {location} is empty or unreadable"
        )
    categories: dict[str, dict[str, CategoryStats]] = {}
    if len(category_rows) <= MAX_LISTED_CATEGORIES:
        for feature, category, *stats in sorted(category_rows, key=lambda row: row[:2]):
            categories.setdefault(feature, {})[category] = CategoryStats(*stats)
        counts = {
            name: sum(stats.n_rows or 0 for stats in entries.values())
            for name, entries in categories.items()
        }
        categories_df = None
    else:
        categories_df = materialize(categories_df)
        counts = dict(
            sorted(categories_df.groupBy("feature").agg(F.sum("n_rows")).collect())
        )
        categories = {name: {} for name in counts}
    candidates = [
        *(row.n_samples for (row,) in metadata_results),
        *(counts.get(name) for name in (*CATEGORICAL, *counts)),
    ]
    n_samples = next(filter(None, candidates), 0)
    stats = {
        row[0]: NumericStats(*row[1 : 1 + len(_NUMERIC_KEYS)]) for row in numeric_rows
    }
    sketches = {
        row[0]: bytes(row.sketch)
        for row in numeric_rows
        if "sketch" in row and row.sketch
    }
    return Profile(stats, categories, n_samples, categories_df, sketches)


def _flatten_documents(documents_df: DataFrame) -> list[DataFrame]:
    numeric_df = documents_df.select(explode("numeric_features")).select(
        "key", "value.*"
    )
    zip_sql = "map_zip_with(coalesce(entry.value_counts, map()), entry.proportions, (c, n, p) -> struct(n AS n, p AS p))"
    categories_df = (
        documents_df.select(explode("categorical_features").alias("feature", "entry"))
        .selectExpr("feature", f"explode({zip_sql})")
        .selectExpr(
            "feature", "key AS category", "value.n AS n_rows", "value.p AS proportion"
        )
    )
    return [
        numeric_df,
        categories_df.dropna(subset="proportion"),
        documents_df.select("metadata.n_samples"),
    ]
