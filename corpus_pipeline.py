"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the data directory. Every stage except the last preserves the columns of ``docs``, regardless of
their names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tidemark.llm.language import UNDETERMINED, fit_language_model, identify_languages
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.pseudonyms import pseudonymize
from tidemark.llm.quality import fit_quality_model, score_quality
from tidemark.llm.queries import MIN_QUALITY, pack_documents, get_pseudonym_key
from tidemark.runtime import new_work_dir
from tidemark.sources.tables import read_table

# More than four standard deviations of the cosine similarity between unrelated profiles.
MIN_LANGUAGE_SCORE = 0.1


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table in ``sf_dir``.

    If no document is labelled, nothing is dropped. Null and empty texts are scored like any other
    text, and duplicate rows get the same result.
    """
    scored_df = score_quality(
        _nest_original_row(docs),
        fit_quality_model(docs, read_table(spark, sf_dir, "labels")),
    )
    return scored_df.filter(col("quality_score") >= MIN_QUALITY).select("document.*")


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``.

    A document's own ``lang`` may be null or incorrect. If no document has a ``lang``, nothing is dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    identified_df = identify_languages(_nest_original_row(docs), model)
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.filter(is_known_language).select("document.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping one row with the smallest ID per group.

    Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def pseudonymize_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and recompute ``n_chars``. All rows are kept; null text stays null."""
    pseudonymized_df = pseudonymize(_nest_original_row(docs), get_pseudonym_key(spark))
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return pseudonymized_df.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk every document and pack the chunks into 2,048-token sequences. Null or empty text yields only EOS.

    Each chunk includes its ``token_ids``, which :func:`tidemark.llm.packing.assemble_sequences` concatenates and pads.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("language", filter_by_language),
    ("near_duplicates", deduplicate_documents),
    ("personal_data", pseudonymize_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output as Parquet to the shared work directory."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so an operator's output columns can't overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))
