"""Test physical plans and partition balance, which determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallyglot.operators.counting import count_words
from tallyglot.operators.graphs import build_cooccurrence_edges
from tallyglot.operators.joins import RepeatedJoin, attach
from tallyglot.operators.library import BOOK, join_book_catalog
from tallyglot.operators.ranking import rank_words
from tallyglot.operators.stop_lists import create_stop_words_df
from tallyglot.operators.vocabulary import word_dispersion
from tallyglot.plans import contexts, counts, rankings, stop_lists, vocabulary
from tallyglot.runtime.scratch import materialize
from tallyglot.runtime.session import clone_session, create_local_df
from tests.support.frames import LINES_SCHEMA, collect_sorted_rows

NUM_TASKS = 12


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def get_max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def wide_spark(shuffling_spark):
    """Return a session that reads each file in a separate task, as Spark does for large files."""
    conf = {
        "spark.sql.shuffle.partitions": NUM_TASKS,
        "spark.sql.files.openCostInBytes": "128m",
    }
    return clone_session(shuffling_spark, conf)


@pytest.fixture(scope="module")
def skewed_lines(wide_spark):
    """Return single-language lines, half in one book, joined to a catalog too large to broadcast."""
    lines_df = wide_spark.range(300_000).selectExpr(
        "if(id % 2 = 0, 0, 1 + id div 200) AS book_id",
        "id AS line_no",
        "translate(string(id), '0123456789', 'abcdefghij') AS text",
    )
    books_df = wide_spark.range(2000).selectExpr("id AS book_id", "'x' AS lang")
    return join_book_catalog(lines_df, books_df)


def test_top_words_runs_in_jvm_and_limits_before_shuffle(spark, sample_dir):
    plan = get_final_plan(rankings.top_words_by_language(spark, sample_dir))
    assert re.search(r"BroadcastHashJoin .*LeftAnti", plan)
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "partial_count" in plan
    assert "ReadSchema: struct<book_id:bigint,lang:string>" in plan
    assert "Python" not in plan


def test_corpus_top_words_avoids_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_final_plan(
        rankings.top_words_corpus(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        counts.tokenize_books,
        contexts.segment_diversity,
        contexts.top_phrases,
        rankings.top_words_history,
        stop_lists.misfiled_books,
        vocabulary.vocabulary_coverage,
    ],
)
def test_text_is_scanned_and_tokenized_once(spark, sample_dir, query):
    plan = get_final_plan(query(spark, sample_dir))
    assert len(re.findall(r"ReadSchema: .*text:string", plan)) == 1
    assert plan.count("regexp_extract_all") == 1
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_no_broadcast_above_threshold(shuffling_spark, sample_dir):
    plan = get_final_plan(rankings.top_words_by_language(shuffling_spark, sample_dir))
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(lambda df: df, id="join"),
        pytest.param(lambda df: count_words(df, BOOK), id="counts"),
        pytest.param(
            lambda df: rank_words(count_words(df, ["lang"]), ["lang"]), id="ranks"
        ),
    ],
)
def test_skewed_book_or_language_is_spread_across_partitions(skewed_lines, operator):
    assert get_max_partition_fraction(operator(skewed_lines)) < 3 / NUM_TASKS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(wide_spark, how):
    facts_df = wide_spark.range(600).selectExpr(
        "nullif(if(id < 500, id % 3, id), 2) AS key", "id"
    )
    lookup_df = wide_spark.range(1, 550).selectExpr("int(id) AS key", "-id AS value")
    salted_df = attach(facts_df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )
    assert "_salt" in get_final_plan(salted_df)
    assert attach(
        facts_df.filter("id < 0"), lookup_df, ["key"], spread_by=["id"], how=how
    ).isEmpty()


def test_repeated_join_shuffles_fact_table_once(wide_spark):
    facts_df = materialize(
        wide_spark.range(600).selectExpr("if(id < 400, 0, id) AS key", "id")
    )
    with RepeatedJoin(facts_df, ["key"], spread_by=["id"]) as repeated_join:
        for factor in (2, 3):
            lookup_df = wide_spark.range(500).selectExpr(
                "id AS key", f"{factor} * id AS value"
            )
            joined_df = repeated_join.attach(lookup_df, how="left")
            assert collect_sorted_rows(joined_df) == collect_sorted_rows(
                facts_df.join(lookup_df, "key", "left")
            )
            plan = (
                joined_df._jdf.queryExecution()
                .executedPlan()
                .finalPhysicalPlan()
                .toString()
            )
            assert plan.count("ENSURE_REQUIREMENTS") == 1
        assert get_max_partition_fraction(joined_df) < 4 / NUM_TASKS


def test_word_dispersion_salts_join_for_word_in_every_book(wide_spark):
    book_counts_df = wide_spark.range(4000).selectExpr(
        "'x' AS lang",
        "id div 2 AS book_id",
        "if(id % 2 = 0, 'the', string(id)) AS word",
        "1L AS n",
    )
    plan = get_final_plan(word_dispersion(materialize(book_counts_df)))
    assert re.search(r"SortMergeJoin \[word#\d+, lang#\d+, _salt#", plan)


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_cooccurrence_edges_are_built_without_shuffling_individual_tokens(
    request, session
):
    spark = request.getfixturevalue(session)
    rows = [("${x}'", 1, 1, "b the a, a b"), ("y", 2, 1, "")]
    lines_df = materialize(create_local_df(spark, LINES_SCHEMA, rows))
    edges_df = build_cooccurrence_edges(
        lines_df, create_stop_words_df(spark, {"${x}'": ["The", "\\"], "y": ["a"]})
    )
    assert collect_sorted_rows(edges_df) == [("${x}'", "a", "b", 2)]
    assert get_final_plan(edges_df).split("Generate")[0].count("Exchange") == 1


def test_unsalted_join_allows_aqe_skew_optimization(wide_spark):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    ids_df = clone_session(wide_spark, skew_conf).range(
        300_000, numPartitions=NUM_TASKS
    )
    facts_df = ids_df.selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    joined_df = attach(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined_df)
