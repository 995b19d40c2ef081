"""Test the built-in queries and the corpus pipeline on the sample tables and small synthetic tables."""

import html
import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyglot.llm import queries
from tallyglot.llm.tables import SCHEMAS, read_table
from tallyglot.runtime.scratch import materialize
from tallyglot.runtime.session import create_local_df
from tests.llm.support import generate_random_words, with_conflicting_columns, words
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_packing import encode_text
from tests.support.frames import collect_sorted_rows


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return sorted(zip(*(table[column].to_pylist() for column in columns)))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL, id="overlap"
        ),
        pytest.param(
            queries.nearest_vectors, queries.NEAREST_VECTORS_SQL, id="vectors"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(statement)
        assert (result_df.columns, collect_sorted_rows(result_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_packed_segment_checksums_match_token_ids(spark, sample_dir):
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    token_ids = {
        doc_id: np.array([*encode_text(text), 1], "<u4") for doc_id, text in texts
    }
    segments = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids.values())
    )
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start :][: segment.length]
        )


def test_predicts_held_out_toxicity_labels(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "toxic"))
    held_out = queries.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    labeled_predictions = [
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    ]
    assert (
        np.mean([predicted for label, predicted in labeled_predictions if label]) >= 0.6
    )
    assert (
        np.mean([predicted for label, predicted in labeled_predictions if not label])
        <= 0.05
    )


def test_near_duplicate_components_match_brute_force(spark, sample_dir):
    expected = brute_force_near_duplicates(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 80
    )
    assert collect_sorted_rows(
        queries.near_duplicate_components(spark, sample_dir)
    ) == sorted(expected)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page)[1])
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.article_texts(spark, sample_dir)) == expected


def test_scores_every_word_of_every_document(spark, sample_dir):
    scored = collect_sorted_rows(queries.pseudo_likelihoods(spark, sample_dir))
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert [row[:2] for row in scored] == [
        (doc_id, len(words(text))) for doc_id, text in texts
    ]
    assert all(-np.inf < row[2] < 0 for row in scored if row[1])


def test_detects_every_mention_of_base_licenses(spark, sample_dir):
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    findings = sorted(queries.license_findings(spark, sample_dir).collect())
    for row, (_, text) in zip(
        findings, read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        tokens = words(text)
        ngrams = (
            (pos, " ".join(tokens[pos : pos + n]))
            for n in (2, 3)
            for pos in range(len(tokens))
        )
        label_by_pos = {
            pos: phrases[ngram] for pos, ngram in ngrams if ngram in phrases
        }
        span = min(label_by_pos, default=None), max(label_by_pos, default=None)
        assert row[1:6] == (
            len(tokens),
            len(label_by_pos),
            *span,
            ",".join(sorted(set(label_by_pos.values()))),
        )
        assert set(label_by_pos.values()) <= set(row.labels.split(","))
        assert ("cc-by-nc" in row.labels) == ("cc by nc" in " ".join(tokens))
        assert (0 < row.score <= 1) == bool(row.labels)


def write_tables(spark, folder, **tables):
    for table_name, rows in tables.items():
        df = with_conflicting_columns(create_local_df(spark, SCHEMAS[table_name], rows))
        df.coalesce(2).write.parquet(f"{folder}/{table_name}.parquet")
    return str(folder)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(71)
    texts = {i: " ".join(generate_random_words(rng, 60, 200)) for i in range(200)}
    # "blorg" is a made-up insult.
    texts |= {i: f"blorg {texts[i]} blorg" for i in range(0, 200, 5)}
    benchmark_text = " ".join(generate_random_words(rng, 12))
    texts |= {
        200: f"{texts[1]} end",
        201: benchmark_text,
        202: None,
        203: "",
        None: "nameless",
    }
    clean_text, texts[2] = texts[2], f"{texts[2]} {benchmark_text}"
    texts[204] = " ".join(generate_random_words(rng, 200_000, 200))
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    labels = [(i, None, int(i % 5 == 0)) for i in range(150)]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[*rows, rows[3]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    df = input_df = read_table(spark, data_dir, "documents")
    dropped_ids_per_stage = [range(0, 200, 5), [200], [201]]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_per_stage):
        df = materialize(stage(spark, df, data_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert df.dtypes == input_df.dtypes
        assert {row.doc_id for row in df.select("doc_id").collect()} == set(texts)
    texts[2] = f"{clean_text} "
    assert df.count() == len(texts)
    assert df.filter("doc_id = 2").select("text", "n_chars").first() == (
        texts[2],
        len(texts[2]),
    )
    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, df, data_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(encode_text(text)) + 1 for doc_id, text in texts.items()
    }


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
