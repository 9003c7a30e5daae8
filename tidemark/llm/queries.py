"""Queries that run the corpus operators on the full tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from tidemark.functions.documents import constant_array
from tidemark.llm.bpe import BytePairVocabulary, decode_ids, encode_texts, read_ranks
from tidemark.llm.collocations import (
    frequent_phrases,
    score_collocations,
    top_collocations,
)
from tidemark.llm.frames import sanitize_text
from tidemark.llm.language import fit_language_model, identify_languages
from tidemark.llm.licenses import build_license_index, scan_licenses
from tidemark.llm.neighbours import build_index, search_index
from tidemark.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    build_conversation_examples,
    chunk_documents,
    estimate_chunk_count,
    pack_examples,
)
from tidemark.llm.pseudonyms import pseudonymize
from tidemark.llm.quality import fit_quality_model, score_quality
from tidemark.llm.token_counts import SentencePieceModel, count_tokens
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokenizing import HuggingFaceTokenizer, resolve_tokenizer_path
from tidemark.llm.whitening import (
    fit_whitening,
    identity_error,
    is_finite_vector,
    whiten,
)
from tidemark.runtime import materialize, new_work_dir
from tidemark.sources.tables import read_table

# Minimum predicted probability for classifying a document as high quality.
MIN_QUALITY = 0.3
# Spark config that holds the pseudonymization key. Spark redacts configs with "secret" in their name from its logs.
PSEUDONYM_KEY_CONF = "spark.tidemark.pseudonymSecret"
# Public placeholder key. Pseudonyms generated with it offer no protection.
DEMO_KEY = "trial key"
# Size of the model's context window, in tokens.
CONTEXT_TOKENS = 4096
COLLOCATIONS_PER_LANGUAGE = 2000
# Per-sequence packing limits for instruction data.
CHAT_LIMITS = SequenceLimits(tokens=2048, segments=8, loss_tokens=1536)

# DuckDB reference implementation of `ranked_collocations`. Not designed to scale.
RANKED_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS cut(piece)
), counts AS MATERIALIZED (
    SELECT lang, size, array_to_string(words[first : first + size - 1], ' ') AS phrase, count(*) AS f
    FROM pieces, range(1, 6) AS sizes(size), unnest(range(1, len(words) - size + 2)) AS places(first)
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
    FROM counts WHERE size > 1 AND f >= 100
), scored AS (
    SELECT whole.lang, whole.phrase, whole.f AS a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, split(phrase, ' ') AS words, unnest(range(1, size)) AS k FROM candidates) AS whole
    JOIN totals ON totals.lang = whole.lang
    JOIN counts AS head ON head.lang = whole.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
WHERE NOT EXISTS (
    FROM candidates AS longer
    WHERE longer.lang = scored.lang AND longer.f >= scored.a AND longer.phrase != scored.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' '))
QUALIFY rank <= 2000
"""


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through seekable token files and return each one's offset, token count and checksum."""
    output_dir = new_work_dir(spark, "tokens")
    tokenizer = HuggingFaceTokenizer(spark, resolve_tokenizer_path("word_bpe_49k.json"))
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer, end_id=2
    )
    stored_tokens = read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 2,048-token training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("token_ids")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all conversations into padded sequences with loss masks, limiting tokens, segments and assistant tokens."""
    tokenizer = HuggingFaceTokenizer(spark, resolve_tokenizer_path("byte_bpe_50k.json"))
    examples = build_conversation_examples(
        read_table(spark, data_dir, "conversations"), tokenizer, 1, CHAT_LIMITS
    )
    return assemble_sequences(
        pack_examples(examples, ["conv_id", "start"], CHAT_LIMITS), CHAT_LIMITS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of exact MIT, Apache and GPL name matches, and all detected licences, per document."""
    documents = read_table(spark, data_dir, "documents")
    scanned = scan_licenses(documents, build_license_index(documents))
    exact_matches = F.filter("licenses", lambda match: match["exact"])

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("long").alias("n_base"),
        array_min(exact_matches["start"]).alias("first_word"),
        array_max(exact_matches["start"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and types of PII values replaced."""
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    pii_types = array_join(sort_array(array_distinct("pii_kinds")), ",")
    return pseudonymized.select(
        "doc_id",
        "text",
        size("pii_kinds").cast("long").alias("n_replaced"),
        pii_types.alias("kinds"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode each text, and return digests of the token IDs and decoded bytes."""
    vocabulary = BytePairVocabulary(
        spark, read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    return decode_ids(
        encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        expr("octet_length(token_ids) DIV 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one fifth of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        documents.filter(~held_out),
        read_table(spark, data_dir, "labels").filter(~held_out),
    )
    scored = score_quality(documents, model)
    score = col("quality_score")
    predicted = (score >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose ID is divisible by 100, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = search_index(
        materialize(build_index(vectors)), vectors.filter(col("vec_id") % 100 == 0)
    )
    return neighbours.withColumnRenamed("distance", "score")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one quarter of the documents when fitting the prototypes."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's byte length and SentencePiece token count, and whether it exceeds the context window."""
    model = SentencePieceModel(spark, resolve_tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def ranked_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    scored = score_collocations(
        frequent_phrases(read_table(spark, data_dir, "documents"))
    )
    return top_collocations(scored, COLLOCATIONS_PER_LANGUAGE).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "occurrences AS a",
        "`left` AS l",
        "`right` AS r",
        "lang_words AS n",
        "score",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the first 32 principal components, scaled to unit variance.

    Entries are first quantized to integers with a step of 1/64 and an offset of one million; vectors that
    would overflow are excluded. ``deviation`` is exactly n² times a vector's squared distance from the mean,
    or null on 64-bit overflow. ``identity_error`` measures how far the whitened covariance is from the identity.
    """
    scaled_expr = "64 * double(entry)"
    quantized = expr(
        f"transform(embedding, entry -> if(abs({scaled_expr}) < 9e18, floor({scaled_expr}) + 1000000, NULL))"
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    model = fit_whitening(vectors, components=32)
    valid_vectors = vectors.filter(
        is_finite_vector(col("embedding")) & (size("embedding") == len(model.mean))
    )
    by_dimension = valid_vectors.select(posexplode("embedding")).groupBy("pos")
    sums = constant_array(
        [total for _, total in sorted(by_dimension.agg(try_sum("col")).collect())],
        "bigint",
    )
    n = lit(model.n).cast("long")
    diffs = zip_with(
        "embedding",
        sums,
        lambda entry, total: try_subtract(try_multiply(n, entry), total),
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    whitened = whiten(vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("value").alias("whitened"),
        get(constant_array(model.explained.tolist(), "double"), "place").alias(
            "explained"
        ),
        lit(identity_error(vectors, model)).alias("identity_error"),
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Chunk and pack documents, returning each chunk's sequence ID, offset, ``token_ids`` and token checksum."""
    limits = SequenceLimits(tokens=2048)
    tokenizer = HuggingFaceTokenizer(
        documents.sparkSession, resolve_tokenizer_path("byte_bpe_50k.json")
    )
    chunks = chunk_documents(documents, tokenizer, end_id=1, limits=limits)
    packed = pack_examples(
        chunks,
        ["doc_id", "start"],
        limits,
        expected=estimate_chunk_count(documents, limits),
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or log a warning and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or DEMO_KEY


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
