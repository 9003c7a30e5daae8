"""Licence detection using a positional inverted index of rare words and native Spark expressions.

The index stores the positions of the highest-IDF words in each template. Each occurrence of an indexed
word in a document votes for the template start offset that its position implies. Offsets with at least
two votes for a template become candidates and are verified: the passage must contain all key phrases
and enough of the template's words, weighted by IDF. This tolerates changes in wording, and common words
add no candidate generation cost.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    concat,
    contains,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tidemark.errors import InputError
from tidemark.llm.frames import let, sanitize_text, with_struct_fields
from tidemark.llm.license_templates import TEMPLATES, LicenseTemplate

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Number of words a licence notice may extend beyond its template on either side.
MATCH_SLACK = 4

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_RULES_SCHEMA = """array<struct<
    label: string, exact: boolean, length: int, slack: int, phrases: array<string>,
    shares: array<struct<word: string, share: double>>>>"""


@dataclass(frozen=True)
class LicenseIndex:
    """Licence templates, per-word IDF, and ``(template, position)`` postings for the rare words."""

    templates: Sequence[LicenseTemplate]
    idf: Mapping[str, float]
    postings: Mapping[str, Sequence[tuple[int, int]]]


def tokenize_words(text: Column) -> Column:
    """Split text into runs of ASCII alphanumeric or non-ASCII characters, lowercasing only A-Z."""
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


def build_license_index(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rare_share: float = 0.5,
) -> LicenseIndex:
    """Index the rarest ``rare_share`` of each template's words, plus the two rarest of each key phrase.

    Rarity is measured by IDF over all documents and templates. Only one count per template word is
    collected to the driver.
    """
    tokenized_templates = [_words(template.text) for template in templates]
    if not tokenized_templates or min(map(len, tokenized_templates)) < 2:
        raise InputError("A licence scan needs templates of at least two words each")
    doc_freq = Counter(word for words in tokenized_templates for word in set(words))
    # Words are never empty, so the empty string is a safe sentinel for counting documents.
    doc_terms = array_append(
        F.filter(tokenize_words(sanitize_text()), lambda word: word.isin(*doc_freq)), ""
    )
    doc_freq.update(
        dict(
            documents.select(explode(array_distinct(doc_terms)))
            .groupBy("col")
            .count()
            .collect()
        )
    )
    num_docs = doc_freq.pop("", 0) + len(templates)
    idf = {word: math.log(1 + num_docs / count) for word, count in doc_freq.items()}

    postings: dict[str, list[tuple[int, int]]] = {}
    for template_id, (template, words) in enumerate(
        zip(templates, tokenized_templates)
    ):
        positions_by_idf = sorted(range(len(words)), key=lambda pos: -idf[words[pos]])
        indexed_positions = set(
            positions_by_idf[: max(2, math.ceil(rare_share * len(words)))]
        )
        for phrase in template.key_phrases:
            indexed_positions.update(
                [
                    pos
                    for pos in positions_by_idf
                    if pos in _place(_words(phrase), words)
                ][:2]
            )
        for pos in sorted(indexed_positions):
            postings.setdefault(words[pos], []).append((template_id, pos))
    return LicenseIndex(templates, idf, postings)


def scan_licenses(
    documents: DataFrame, index: LicenseIndex, min_score: float = 0.5
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all matches in the full ``text`` ordered by start offset.

    Each match has a ``label``, a zero-based word offset ``start``, a ``score`` (the IDF-weighted fraction
    of the template found) and an ``exact`` flag for exact name matches. Matches of different templates
    may overlap, and ties on ``start`` follow template order. Null or empty text has no words or matches.

    Rows are scanned independently, so duplicates are preserved and no shuffle is needed. Existing
    columns with the output names are overwritten. Empty input produces empty output.
    """

    def scan_words(words: Column) -> Column:
        candidates = transform(
            _find_candidates(words, index),
            lambda vote: _verify_candidate(words, vote, index),
        )
        matches = F.filter(
            candidates, lambda candidate: candidate["score"] >= min_score
        )
        return struct(
            size(words).cast("long").alias("n_words"), matches.alias("licenses")
        )

    return with_struct_fields(
        documents, let(tokenize_words(sanitize_text()), scan_words)
    )


def _find_candidates(words: Column, index: LicenseIndex) -> Column:
    """Return the votes that occur at least twice, encoded as ``start * num_templates + template_id``."""
    num_templates = len(index.templates)
    offsets = {
        word: [template_id - pos * num_templates for template_id, pos in entries]
        for word, entries in index.postings.items()
    }
    postings = _nested_literal(offsets, "map<string, array<long>>")
    hit_positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(*offsets), pos))
    )
    votes = transform(
        hit_positions,
        lambda pos: transform(
            postings[words[pos]],
            lambda offset: pos.cast("long") * num_templates + offset,
        ),
    )
    return let(
        sort_array(flatten(votes)),
        lambda sorted_votes: array_distinct(
            F.filter(sorted_votes, lambda vote, i: vote == get(sorted_votes, i + 1))
        ),
    )


def _verify_candidate(words: Column, vote: Column, index: LicenseIndex) -> Column:
    """Decode a vote into a scored match struct. The score is null if a key phrase is missing."""
    num_templates = len(index.templates)
    template_id = pmod(vote, lit(num_templates))
    start = ((vote - template_id) / num_templates).cast("int")

    def build_match(rule: Column) -> Column:
        passage_start = greatest(start - rule["slack"], lit(0))
        passage = F.slice(
            words,
            passage_start + 1,
            start + rule["length"] + rule["slack"] - passage_start,
        )
        score = let(
            concat(lit(" "), array_join(passage, " "), lit(" ")),
            lambda text: _score(text, rule),
        )
        match_start = greatest(start, lit(0)).cast("long")
        fields = {
            "label": rule["label"],
            "start": match_start,
            "score": score,
            "exact": rule["exact"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    rules = _nested_literal(
        [_build_rule(template, index.idf) for template in index.templates],
        _RULES_SCHEMA,
    )
    return let(rules[template_id.cast("int")], build_match)


def _score(passage: Column, rule: Column) -> Column:
    missing_weight = aggregate(
        rule["shares"],
        lit(0.0),
        lambda acc, entry: acc
        + when(contains(passage, entry["word"]), 0.0).otherwise(entry["share"]),
    )
    return when(
        forall(rule["phrases"], lambda phrase: contains(passage, phrase)),
        1 - missing_weight,
    )


def _build_rule(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words = _words(template.text)
    is_exact = not template.key_phrases
    unique_words = sorted(set(words))
    total_idf = sum(idf[word] for word in unique_words)
    return {
        "label": template.label,
        "exact": is_exact,
        "length": len(words),
        "slack": 0 if is_exact else MATCH_SLACK,
        "phrases": [
            f" {' '.join(_words(phrase))} "
            for phrase in template.key_phrases or [template.text]
        ],
        "shares": [
            {"word": f" {word} ", "share": idf[word] / total_idf}
            for word in unique_words
        ],
    }


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))


def _place(phrase: list[str], template_words: list[str]) -> range:
    for start in range(len(template_words)):
        if template_words[start : start + len(phrase)] == phrase:
            return range(start, start + len(phrase))
    raise InputError(f"The key phrase '{' '.join(phrase)}' is not in its template")


def _nested_literal(value: object, schema: str) -> Column:
    """Convert a nested value to an expression that the optimizer constant-folds into a literal."""
    return from_json(lit(json.dumps(value)), schema)
