"""Compare license scanning with brute-force template matching, using synthetic notices."""

import math
import random

import pytest

from tallyglot.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyglot.llm.licenses import scan_licenses
from tests.llm.support import create_documents_df, with_conflicting_columns, words
from tests.support.frames import collect_sorted_rows


def brute_force_license_match(doc_words, idf):
    word_by_pos = dict(enumerate(doc_words))
    for start in range(-30, len(doc_words)):
        for template_idx, template in enumerate(TEMPLATES):
            template_words = words(template.text)
            matched = [
                w if word_by_pos.get(pos) == w else "_"
                for pos, w in enumerate(template_words, start)
            ]
            score = sum(idf.get(word, 0) for word in matched) / sum(
                idf[word] for word in template_words
            )
            phrases = template.key_phrases or [template.text]
            if score >= 0.7 and all(
                " ".join(words(p)) in " ".join(matched) for p in phrases
            ):
                yield max(start, 0), template_idx, template.label, pytest.approx(score)


def test_indexed_scan_matches_brute_force(spark):
    rng, rows = random.Random(61), []
    for doc_id in range(60):
        tokens = words(
            " ".join(template.text for template in rng.choices(TEMPLATES, k=3))
        )
        noisy_tokens = [
            rng.choice([word.upper()] * 7 + ["the", "other"]) for word in tokens
        ]
        rows.append((doc_id, ", ".join(noisy_tokens[rng.randrange(3) :])))
    tokenized_docs = [words(text) for _, text in rows]
    vocabulary = {word for template in TEMPLATES for word in words(template.text)}
    idf = {
        w: 1 + math.log(61 / (1 + sum(w in doc for doc in tokenized_docs)))
        for w in vocabulary
    }

    result_df = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    actual = collect_sorted_rows(result_df)
    for (_, n_words, matches), doc_words in zip(actual, tokenized_docs, strict=True):
        expected = sorted(
            brute_force_license_match(doc_words, idf), key=lambda match: match[:2]
        )
        assert (n_words, list(map(tuple, matches))) == (len(doc_words), expected)
    assert any(match.score < 1 for *_, matches in actual for match in matches)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Exchange", "from_json"))


def test_ignores_notice_without_key_phrase(spark):
    notice = "This is free and unencumbered {} released into the {} domain"
    rows = [
        (1, notice.format("poetry", "public")),
        (2, notice.format("software", "private")),
    ]
    result_df = scan_licenses(create_documents_df(spark, rows)).select(
        "doc_id", "matches.label"
    )
    assert collect_sorted_rows(result_df) == [(1, ["unlicense"]), (2, [])]


def test_handles_edge_case_rows_and_very_long_text(spark):
    rows = [
        (None, "MIT\n_License"),
        (1, None),
        (2, ""),
        (3, "mit licenses"),
        (3, "mit licenses"),
    ]
    documents_df = create_documents_df(
        spark, [*rows, (4, "Apache License " * 100_000), (5, "émit license")]
    )
    result_df = scan_licenses(documents_df).selectExpr(
        "doc_id", "n_words", "size(matches)"
    )
    assert collect_sorted_rows(result_df) == [
        (None, 2, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 0),
        (3, 2, 0),
        (4, 200_000, 100_000),
        (5, 2, 0),
    ]
    assert scan_licenses(documents_df.limit(0)).isEmpty()


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="not part of"):
        scan_licenses(
            create_documents_df(spark, []),
            [LicenseTemplate("own", "some words", ("other",))],
        )


def test_spdx_tag_matches_only_its_license_family(spark):
    tags = "MIT Apache-2.0 GPL-2.0-only LGPL-2.1 AGPL-3.0 MPL-2.0 EPL-2.0 BSD-3-Clause ISC".split()
    rows = [
        (doc_id, f"// SPDX-License-Identifier: {tag}")
        for doc_id, tag in enumerate([*tags, "Other"])
    ]
    actual = scan_licenses(create_documents_df(spark, rows)).orderBy("doc_id").collect()
    labels = [[match.label for match in row.matches] for row in actual]
    assert labels == [*([tag.partition("-")[0].lower()] for tag in tags), []]
