"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

Only training uses a sample, whose size is capped by ``SampleLimits``. Scoring streams every word of
every document through the model and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglot.llm.columns import unique_column_name, sanitize_text, extract_words
from tallyglot.llm.crf import LinearChainCRF, fit_crf, minimize
from tallyglot.llm.toxic_cues import find_cues, label_words
from tallyglot.llm.words import TokenizedTexts, pieces
from tallyglot.runtime.scratch import materialize, scratch_scope

_TAGGER_OUTPUT_SCHEMA = "evidence array<double>, spans array<struct<start: long, end: long, probability: double>>"


@dataclass(frozen=True)
class SampleLimits:
    """Training limits: documents per class, word sequences per class, and total cues."""

    documents: int = 4000
    sequences: int = 4000
    cues: int = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that map its features to a document score.

    With the default weights, a text is classified as clean unless it has a high-confidence span.
    """

    tagger: LinearChainCRF
    calibration: tuple[float, ...] = (0.0, -5.0, 6.0, 0.0)


def is_held_out(folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` is in the fold held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(0)


def fit_tagger(
    sequences: DataFrame, max_sequences: int = SampleLimits.sequences
) -> LinearChainCRF:
    """Fit the CRF to short labelled sequences, given as ``words`` and boolean ``tags`` arrays.

    Samples by hash up to ``max_sequences`` sequences with a toxic word and as many without one.
    """
    has_span = F.array_contains("tags", True)
    hash_ordered = sequences.select("words", "tags").orderBy(
        F.xxhash64("words", "tags")
    )
    samples = [
        hash_ordered.filter(condition).limit(max_sequences).toArrow()
        for condition in (has_span, ~has_span)
    ]
    table = pa.concat_tables(samples)
    return fit_crf(table["words"].combine_chunks(), table["tags"].combine_chunks())


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    tagger: LinearChainCRF | None = None,
) -> ToxicityModel:
    """Fit a toxicity model to ``doc_id, text`` documents and ``doc_id, toxic`` (0 or 1) labels.

    If no ``tagger`` trained on annotated words is given, one is fitted to derived word labels.
    Labels with a null in either column are ignored, and conflicting labels resolve to toxic.
    If there are no labels, every document scores below 0.5.
    """
    with scratch_scope(documents.sparkSession):
        valid_labels = labels.select(
            "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
        ).dropna()
        valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        doc_ids = documents.select("doc_id").distinct()
        valid_labels = materialize(valid_labels.join(doc_ids, "doc_id", "left_semi"))
        sample = materialize(
            _stratified_sample(documents, valid_labels, limits.documents)
        )
        if tagger is None:
            sequences = label_words(sample, find_cues(sample, limits.cues))
            tagger = fit_tagger(materialize(sequences), limits.sequences)
        tagged = sample.select(
            "toxic", _apply_tagger(tagger, F.col("text")).evidence.alias("evidence")
        )
        class_sizes = dict(valid_labels.groupBy("toxic").count().collect())
        return ToxicityModel(tagger, _calibrate(sorted(tagged.collect()), class_sizes))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and toxic ``spans`` for each ``doc_id, text`` row.

    A span is a run of words with marginals above 0.5. It has zero-based ``start`` and exclusive
    ``end`` offsets in code points, and its maximum ``probability``. The score depends only on the
    text, and is 0 if the text is null or has no words. Duplicate rows and null IDs are scored
    like any other row.
    """
    tagged = documents.select(
        "doc_id", _apply_tagger(model.tagger, F.col("text")).alias("tagged")
    )
    return tagged.select(
        "doc_id", _toxicity_score(model, F.col("tagged")).alias("score"), "tagged.spans"
    )


def remove_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``documents`` that score below ``threshold``, including null texts."""
    temp_col = unique_column_name(documents, "tagged")
    tagged = documents.withColumn(temp_col, _apply_tagger(model.tagger, F.col("text")))
    return tagged.filter(_toxicity_score(model, F.col(temp_col)) < threshold).drop(
        temp_col
    )


def _stratified_sample(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` IDs per class, keep one text per ID and deduplicate."""
    hash_ordered = labels.orderBy(F.xxhash64("doc_id"), "doc_id")
    toxic, clean = (
        hash_ordered.filter(condition).limit(max_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    sampled = texts.join(F.broadcast(toxic.union(clean)), "doc_id")
    deduplicated = sampled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return (
        deduplicated.select("toxic", "text")
        .distinct()
        .withColumn("words", extract_words("text"))
    )


def _apply_tagger(tagger: LinearChainCRF, text: Column) -> Column:
    @F.arrow_udf(_TAGGER_OUTPUT_SCHEMA)
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in pieces(texts):
                words = TokenizedTexts(texts[text_slice])
                marginals = tagger.marginals(
                    words.vocabulary, words.codes, words.bounds
                )
                columns = [
                    _compute_document_features(words, marginals),
                    _extract_spans(words, marginals),
                ]
                yield pa.StructArray.from_arrays(columns, ["evidence", "spans"])

    # Mark the UDF nondeterministic so Spark does not inline it into every filter that uses it.
    return tag.asNondeterministic()(sanitize_text(text))


def _compute_document_features(
    words: TokenizedTexts, marginals: np.ndarray
) -> pa.Array:
    """Return per-text features: log length, intercept, maximum marginal and log soft span count.

    Marginals are squared so that small probabilities do not accumulate over a long clean text.
    """
    max_marginal = np.zeros(len(words.counts))
    np.maximum.at(max_marginal, words.text_numbers, marginals)
    soft_count = words.sum_by_text(marginals**2)
    columns = [
        np.log1p(words.counts),
        np.ones_like(max_marginal),
        max_marginal,
        np.log1p(soft_count),
    ]
    return pa.array(list(np.stack(columns, axis=1)), pa.list_(pa.float64()))


def _extract_spans(words: TokenizedTexts, marginals: np.ndarray) -> pa.Array:
    starts, ends = words.runs(marginals > 0.5)
    columns = [*words.char_spans(starts, ends), np.maximum.reduceat(marginals, starts)]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "probability"])
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), spans)


def _toxicity_score(model: ToxicityModel, tagged: Column) -> Column:
    logit = sum(
        weight * tagged.evidence[i] for i, weight in enumerate(model.calibration)
    )
    return F.when(tagged.evidence[0] > 0, 1 / (1 + F.exp(-logit))).otherwise(0.0)


def _calibrate(
    rows: list, class_sizes: dict[bool, int], l2_penalty: float = 0.1
) -> tuple[float, ...]:
    """Fit a logistic regression, reweighting classes to their proportions in the full label set."""
    is_toxic = np.array([row.toxic for row in rows], bool)
    features = np.array([row.evidence for row in rows]).reshape(-1, 4)
    sample_weights = np.zeros(len(rows))
    for label, size in class_sizes.items():
        sample_weights[is_toxic == label] = (
            size / sum(class_sizes.values()) / np.mean(is_toxic == label)
        )
    prior = np.array(ToxicityModel.calibration)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        delta = weights - prior
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + l2_penalty * delta @ delta / 2
        )
        residuals = sample_weights * (np.exp(-np.logaddexp(0, -logits)) - is_toxic)
        return loss, residuals @ features + l2_penalty * delta

    return tuple(minimize(loss_and_gradient, prior).tolist())
