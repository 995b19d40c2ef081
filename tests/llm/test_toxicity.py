"""Compare the CRF with brute-force enumeration and check held-out scores. All insults are made up."""

import itertools
import random

import numpy as np
import pytest

from tallyglot.llm.crf import forward_backward
from tallyglot.llm.toxicity import (
    SampleLimits,
    ToxicityModel,
    fit_tagger,
    fit_toxicity,
    remove_toxic,
    score_toxicity,
)
from tallyglot.runtime.session import create_local_df
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support.frames import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blorg", "snurfle", *(f"grunk{suffix}" for suffix in "aeiou")]


def generate_document(rng, is_toxic):
    tokens = generate_random_words(rng, rng.randrange(20, 120), 300)
    for _ in range(is_toxic * rng.randrange(2, 5)):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    labels = [(i, int(i % 6 == 0)) for i in range(600)]
    rows = [(i, generate_document(rng, is_toxic)) for i, is_toxic in labels] + [
        (600, None),
        (None, "blorg"),
    ]
    labels += [(0, 0), (1, None), (None, 1), (600, 0), (9999, 1)]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows + rows[:5]))
    return fit_toxicity(
        documents_df,
        create_local_df(spark, LABELS_SCHEMA, labels),
        SampleLimits(documents=300),
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 6.0])
def test_forward_backward_matches_brute_force_enumeration(coupling):
    logits = np.random.default_rng(0).normal(-coupling / 2, 2, 11)
    offsets = np.array([0, 1, 1, 9, 11])
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=len(logits))))
    pair_counts = np.delete(
        tag_sequences[:, 1:] * tag_sequences[:, :-1], [0, 8], axis=1
    ).sum(axis=1)
    weights = np.exp(tag_sequences @ logits + coupling * pair_counts)
    marginals, mean_pair_count, log_partition = forward_backward(
        logits, coupling, offsets
    )
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert mean_pair_count == pytest.approx(weights @ pair_counts / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(6)
    rows = [(i, generate_document(rng, i % 2)) for i in range(200)]
    scores = score_toxicity(create_documents_df(spark, rows), model).collect()
    assert all(
        (row.score >= 0.5) == row.doc_id % 2 and 0 <= row.score <= 1 for row in scores
    )


def test_detects_spans_at_end_of_very_long_text(spark, model):
    clean_text = "é " + " ".join(generate_random_words(random.Random(7), 500_000, 300))
    text = f"{clean_text} BLORG, w1 w2 grunky w3 snurfle w4 blorg!"
    documents_df = create_documents_df(spark, [(1, clean_text), (2, text)])
    clean_row, toxic_row = sorted(score_toxicity(documents_df, model).collect())
    assert clean_row.score < 0.5 <= toxic_row.score and not clean_row.spans
    assert [text[s.start : s.end] for s in toxic_row.spans] == [
        "BLORG",
        "grunky",
        "snurfle",
        "blorg",
    ]


def test_scores_edge_case_rows_and_removes_only_toxic_rows(spark, model):
    rows = [(None, "w1 w2"), (1, None), (2, ""), (3, "?"), (4, "w1"), (4, "w1")]
    rows += [(5, "blorg w1 blorg")]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    scores = [
        row[1] for row in collect_sorted_rows(score_toxicity(documents_df, model))
    ]
    assert scores[1:4] == [0, 0, 0] and scores[4] == scores[5]
    filtered_df = remove_toxic(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == rows[:-1]
    assert score_toxicity(documents_df.limit(0), model).isEmpty()


def test_tagger_learns_context_from_word_annotations(spark):
    annotated = [
        (["you", "turnip"], [False, True]),
        (["boiled", "turnip"], [False, False]),
    ] * 30
    tagger = fit_tagger(
        create_local_df(spark, "words array<string>, tags array<boolean>", annotated)
    )
    documents_df = create_documents_df(spark, [(1, "Boiled turnip"), (2, "You turnip")])
    scored_df = score_toxicity(documents_df, ToxicityModel(tagger))
    assert collect_sorted_rows(scored_df.select("doc_id", "spans.start")) == [
        (1, []),
        (2, [4]),
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_removes_nothing_when_trained_without_toxic_examples(spark, labels):
    documents_df = create_documents_df(spark, [(1, "w1 w2"), (2, "blorg " * 500)])
    model = fit_toxicity(documents_df, create_local_df(spark, LABELS_SCHEMA, labels))
    assert remove_toxic(documents_df, model).count() == 2
