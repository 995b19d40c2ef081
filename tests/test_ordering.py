"""Test that distributed ranks and running sums match a single window over the whole group."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tallyglot.operators.ordering import add_running_sums
from tallyglot.operators.ranking import rank_words, sort_by_frequency, top_words
from tallyglot.runtime.session import create_local_df
from tests.support.frames import TOTALS_SCHEMA, collect_sorted_rows

_rng = random.Random(3)
WORD_COUNTS = [
    (_rng.choice(["big"] * 8 + ["small", None]), f"w{i}", _rng.choice([1, 1, 1, 2, i]))
    for i in range(3000)
]
WORD_COUNTS += [("ties", word, 5) for word in ["z", "é", "a", "𐐨", "ｚ"]]


def ranked(counts):
    sorted_counts = sorted(counts, key=lambda row: (str(row[0]), -row[2], row[1]))
    groups = groupby(sorted_counts, key=lambda row: row[0])
    return {(*row, pos) for _, rows in groups for pos, row in enumerate(rows)}


def test_ranks_are_contiguous_across_partitions(shuffling_spark):
    ranked_df = rank_words(
        create_local_df(shuffling_spark, TOTALS_SCHEMA, WORD_COUNTS), ["lang"]
    )
    assert set(collect_sorted_rows(ranked_df)) == ranked(WORD_COUNTS)


def test_ranks_are_global_without_group_keys(shuffling_spark):
    counts = [("all", word, n) for _, word, n in WORD_COUNTS]
    assert set(
        collect_sorted_rows(
            rank_words(create_local_df(shuffling_spark, TOTALS_SCHEMA, counts))
        )
    ) == ranked(counts)


@pytest.mark.parametrize("k", [0, 3, 1500])
def test_top_words_breaks_ties_by_code_point(shuffling_spark, k):
    top_df = top_words(
        create_local_df(shuffling_spark, TOTALS_SCHEMA, WORD_COUNTS), ["lang"], k
    )
    expected = {row for row in ranked(WORD_COUNTS) if row[3] < k}
    assert (
        set(collect_sorted_rows(top_df.select("lang", "word", "n", "pos"))) == expected
    )


def test_sort_by_frequency_orders_by_descending_count_then_word(shuffling_spark):
    result = sort_by_frequency(
        create_local_df(shuffling_spark, TOTALS_SCHEMA, WORD_COUNTS)
    ).collect()
    assert result == sorted(WORD_COUNTS, key=lambda row: (-row[2], row[1]))


def test_running_sums_accumulate_across_blocks_and_gaps(shuffling_spark):
    positions = sorted(random.Random(5).sample(range(-200, 400), 150))
    rows = [(key, pos, abs(pos) % 4) for key in "ab" for pos in positions]
    values_df = create_local_df(
        shuffling_spark, "key string, place bigint, value bigint", rows
    )
    sums_df = add_running_sums(
        values_df, ["key"], "place", {"total": F.col("value")}, block_rows=7
    )
    expected_totals = list(accumulate(abs(pos) % 4 for pos in positions)) * 2
    assert collect_sorted_rows(sums_df) == [
        (*row, total) for row, total in zip(rows, expected_totals)
    ]
