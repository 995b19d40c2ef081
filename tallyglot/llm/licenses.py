"""Detect license notices using a positional index of their rarest words.

One pass reduces each document to its license words, preserving their positions. Counting these
gives each word's inverse document frequency (IDF). A document's highest-IDF license words are then
looked up in the template postings to find candidate start positions. The template's other postings
are intersected with the document at their relative offsets, and its key phrases are verified.

Only built-in Spark expressions are used. Only the license word counts are shuffled, and the work
per document is linear in its length.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglot.llm.columns import WORD_PATTERN, nested_literal, extract_words
from tallyglot.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyglot.runtime.scratch import materialize

_POSTINGS_SCHEMA = (
    "array<array<struct<word: string, offset: int, share: double, mandatory: boolean>>>"
)
_RARE_WORDS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Return ``doc_id, n_words, matches`` for each ``doc_id, text`` row.

    A match has ``first_word`` (zero-based), ``template`` (its index in ``templates``), ``label``
    and ``score``, the fraction of the template's IDF weight found at the expected positions. It
    must contain all key phrases and reach ``min_score``, so other words may be substituted but not
    shifted. All matches are reported, including overlapping ones, ordered by position and template.

    Null or empty text has no words and no matches. Duplicate rows and null ids are processed like
    any others, and an empty input produces no rows.
    """
    if not templates or not 0 < min_score <= 1:
        raise ValueError("there must be templates, and min_score must be within (0, 1]")
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    license_words = F.transform(
        extract_words("text"), lambda word: F.when(word.isin(vocabulary), word)
    )
    index = materialize(documents.select("doc_id", license_words.alias("words")))

    idf = _compute_idf(index, vocabulary)
    postings = [_build_postings(template, idf) for template in templates]
    candidates = _find_candidates(
        F.col("words"), _build_rare_word_index(postings, min_score), len(templates)
    )
    scored = F.transform(
        candidates,
        lambda candidate: _score_candidate(
            F.col("words"), candidate, templates, postings
        ),
    )
    return index.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(F.filter(scored, lambda match: match.score >= min_score)).alias(
            "matches"
        ),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(index: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute each license word's IDF over all documents, collecting at most one count per word."""
    doc_words = index.select(F.explode(F.array_distinct("words")).alias("word"))
    doc_freqs = dict(doc_words.groupBy("word").count().collect())
    n_docs = index.count()
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(template: LicenseTemplate, idf: Mapping[str, float]) -> list[dict]:
    words = _tokenize(template.text)
    mandatory_offsets = set()
    for key_phrase in template.key_phrases or [template.text]:
        phrase = _tokenize(key_phrase)
        starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        if not phrase or not starts:
            raise ValueError(
                f"{key_phrase!r} is not part of its {template.label} template"
            )
        mandatory_offsets.update(range(starts[0], starts[0] + len(phrase)))
    total_weight = sum(idf[word] for word in words)
    return [
        {
            "word": word,
            "offset": offset,
            "share": idf[word] / total_weight,
            "mandatory": offset in mandatory_offsets,
        }
        for offset, word in enumerate(words)
    ]


def _build_rare_word_index(
    postings: Sequence[list[dict]], min_score: float
) -> dict[str, list[dict]]:
    """Index enough of each template's highest-IDF words that every match contains at least one."""
    rare_word_index = defaultdict(list)
    for template_id, template_postings in enumerate(postings):
        remaining_weight = 1.0
        for posting in sorted(template_postings, key=lambda posting: -posting["share"]):
            rare_word_index[posting["word"]].append(
                {"template": template_id, "offset": posting["offset"]}
            )
            remaining_weight -= posting["share"]
            if posting["mandatory"] or remaining_weight < min_score - 1e-9:
                break
    return rare_word_index


def _find_candidates(
    words: Column, rare_word_index: Mapping[str, list], n_templates: int
) -> Column:
    """Return the distinct ``start, template`` candidates implied by a document's rare words."""
    lookup = nested_literal(rare_word_index, _RARE_WORDS_SCHEMA)
    rare_positions = F.transform(
        words, lambda word, pos: F.when(word.isin(list(rare_word_index)), pos)
    )

    # Pack both fields into one long, since Spark deduplicates structs in quadratic time.
    def pack_candidates(pos: Column) -> Column:
        postings = lookup[F.get(words, pos)]
        return F.transform(
            postings, lambda p: (pos - p.offset).cast("long") * n_templates + p.template
        )

    def unpack_candidate(key: Column) -> Column:
        start = F.floor(key / n_templates)
        template_id = F.pmod(key, F.lit(n_templates))
        return F.struct(
            start.cast("int").alias("start"), template_id.cast("int").alias("template")
        )

    packed_keys = F.array_distinct(
        F.flatten(F.transform(F.array_compact(rare_positions), pack_candidates))
    )
    return F.transform(packed_keys, unpack_candidate)


def _score_candidate(
    words: Column,
    candidate: Column,
    templates: Sequence[LicenseTemplate],
    postings: list[list[dict]],
) -> Column:
    """Score one candidate and return its match struct.

    The score starts at 1. Each missing word subtracts its share of the IDF weight, or 1 if it is
    part of a key phrase.
    """

    def apply_penalty(score: Column, posting: Column) -> Column:
        word_matches = F.get(words, candidate.start + posting.offset) == posting.word
        return score - F.when(word_matches, 0).when(posting.mandatory, 1).otherwise(
            posting.share
        )

    labels = nested_literal([template.label for template in templates], "array<string>")
    score = F.aggregate(
        F.get(nested_literal(postings, _POSTINGS_SCHEMA), candidate.template),
        F.lit(1.0),
        apply_penalty,
    )
    return F.struct(
        F.greatest(candidate.start, F.lit(0)).cast("long").alias("first_word"),
        candidate.template.alias("template"),
        F.get(labels, candidate.template).alias("label"),
        score.alias("score"),
    )
