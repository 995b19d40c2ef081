"""Derive weak word-level labels from document labels, for corpora without annotated spans.

A *cue* is a word or prefix that is much more frequent in toxic documents than in clean ones.
Words that match a cue in a toxic document are labelled toxic. All other words are labelled clean.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglot.llm.crf import PREFIX_LENGTHS

SEQUENCE_WORDS = 24
# Minimum ratio of a cue's frequency in toxic text to its frequency in clean text.
MIN_RATE_RATIO = 5
# A toxic document's weight is multiplied by this factor for each selected cue it contains.
EXPLAINED_FACTOR = 0.7


def find_cues(sample: DataFrame, max_cues: int) -> list[str]:
    """Select up to ``max_cues`` cues from ``toxic, words`` rows. Whole-word cues end with ``$``.

    Spark ranks all word forms by likelihood ratio, and the top candidates are selected greedily.
    Documents that already contain a cue are down-weighted, so that their other rare words do not
    also become cues.
    """
    documents = sample.select(
        F.monotonically_increasing_id().alias("row"),
        "toxic",
        F.array_distinct("words").alias("own"),
    )
    word_counts = dict(documents.groupBy("toxic").agg(F.sum(F.size("own"))).collect())
    if not (word_counts.get(True) and word_counts.get(False)):
        return []
    toxic_fraction = word_counts[True] / (word_counts[True] + word_counts[False])
    llr_threshold = math.log(word_counts[True])

    occurrences = documents.select(
        "row", "toxic", F.explode("own").alias("word")
    ).select("row", "toxic", F.explode(_word_forms(F.col("word"))).alias("form"))
    form_counts = occurrences.groupBy("form").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    stats = (F.col("toxic"), F.col("clean"), toxic_fraction)
    llr = _log_likelihood_ratio(*stats, F.log)
    # Break ties in favour of the longest form, which generalises least to unseen words.
    ranked = form_counts.filter(
        _is_toxic_specific(*stats) & (llr >= llr_threshold)
    ).orderBy(llr.desc(), F.length("form").desc(), "form")
    clean_counts = dict(ranked.select("form", "clean").limit(max_cues).collect())
    toxic_occurrences = occurrences.filter(
        F.col("toxic") & F.col("form").isin(list(clean_counts))
    )
    rows_by_form = dict(
        toxic_occurrences.groupBy("form").agg(F.collect_list("row")).collect()
    )
    return (
        _select_cues_greedily(clean_counts, rows_by_form, toxic_fraction, llr_threshold)
        if rows_by_form
        else []
    )


def label_words(sample: DataFrame, cues: list[str]) -> DataFrame:
    """Split ``toxic, words`` rows into short labelled sequences of ``words, tags``.

    Sequences from toxic documents are dropped if they have no cue, since their labels are unknown.
    """
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(SEQUENCE_WORDS))
    sequences = F.transform(
        starts, lambda start: F.slice("words", start, SEQUENCE_WORDS)
    )

    def is_toxic_word(word: Column) -> Column:
        return F.col("toxic") & F.exists(
            _word_forms(word), lambda form: form.isin(cues)
        )

    return (
        sample.filter(F.size("words") > 0)
        .select("toxic", F.explode(sequences).alias("words"))
        .withColumn("tags", F.transform("words", is_toxic_word))
        .filter(~F.col("toxic") | F.array_contains("tags", True))
        .drop("toxic")
    )


def _word_forms(word: Column) -> Column:
    lowercased = F.lower(word)
    prefixes = [
        F.when(F.length(word) >= n, F.substring(lowercased, 1, n))
        for n in PREFIX_LENGTHS
    ]
    return F.array_compact(F.array(F.concat(lowercased, F.lit("$")), *prefixes))


def _is_toxic_specific(toxic_count, clean_count, toxic_fraction: float):
    return toxic_count / toxic_fraction >= MIN_RATE_RATIO * clean_count / (
        1 - toxic_fraction
    )


def _log_likelihood_ratio(toxic_count, clean_count, toxic_fraction: float, log_fn):
    """Return the log-likelihood ratio of per-class rates to a pooled rate, for columns or arrays."""
    total = toxic_count + clean_count + 1e-9
    return toxic_count * log_fn(
        (toxic_count + 1e-9) / (total * toxic_fraction)
    ) + clean_count * log_fn((clean_count + 1e-9) / (total * (1 - toxic_fraction)))


def _select_cues_greedily(
    clean_counts: dict[str, int],
    rows_by_form: dict[str, list[int]],
    toxic_fraction: float,
    llr_threshold: float,
) -> list[str]:
    forms = list(clean_counts)
    clean_count_array = np.array(list(clean_counts.values()))
    form_indices = np.repeat(
        np.arange(len(forms)), [len(rows_by_form[form]) for form in forms]
    )
    rows, row_indices = np.unique(
        np.concatenate([rows_by_form[form] for form in forms]), return_inverse=True
    )
    weights = np.ones(len(rows))
    is_candidate = np.ones(len(forms), bool)
    cues = []
    while True:
        stats = (
            np.bincount(form_indices, weights[row_indices]),
            clean_count_array,
            toxic_fraction,
        )
        llr = _log_likelihood_ratio(*stats, np.log).round(6) * (
            is_candidate & _is_toxic_specific(*stats)
        )
        best = llr.argmax()
        if llr[best] < llr_threshold / 2:
            return cues
        cues.append(forms[best])
        is_candidate &= [
            not (f.startswith(cues[-1]) or cues[-1].startswith(f)) for f in forms
        ]
        np.multiply.at(weights, row_indices[form_indices == best], EXPLAINED_FACTOR)
