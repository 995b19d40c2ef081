"""Test tokenization, UTF-8 decoding and the column helper functions."""

import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tallyglot.functions import arithmetic, calendar, paths, report_lines, text
from tallyglot.operators.counting import (
    count_words,
    split_words,
    sum_counts,
    union_counts,
)
from tallyglot.runtime.session import create_local_df
from tests.support.frames import collect_sorted_rows

WORD_CASES = {
    "": [],
    "  a b ": ["a", "b"],
    "don't": ["don", "t"],
    "м’яч": ["м", "яч"],
    "м\N{MODIFIER LETTER APOSTROPHE}яч": ["м\N{MODIFIER LETTER APOSTROPHE}яч"],
    "well-fed": ["well", "fed"],
    "ab12cd_e": ["ab", "cd", "e"],
    "cafe\N{COMBINING ACUTE ACCENT}s café": ["cafe", "s", "café"],
    "Straße STRASSE": ["straße", "strasse"],
    "漢字かな x": ["漢字かな", "x"],
    "İz": ["i\N{COMBINING DOT ABOVE}z"],
    "ΟΔΟΣ ΟΔΟΣ.Α": ["οδος", "οδος", "α"],
    "𐐀𐐁": ["𐐨𐐩"],
}


def evaluate_expression(spark, data_type, values, column_func):
    df = create_local_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_sorted_rows(df.select("value", column_func(F.col("value")))))


def test_tokenizes_text_into_lowercase_letter_sequences(spark):
    assert evaluate_expression(spark, "string", WORD_CASES, text.words) == WORD_CASES


def test_split_words_rows_match_token_arrays(spark):
    texts_df = create_local_df(
        spark, "key string, text string", [(t, t) for t in [*WORD_CASES, None]]
    )
    expected = [(key, word) for key, words in WORD_CASES.items() for word in words]
    assert collect_sorted_rows(split_words(texts_df)) == sorted(expected)


def test_batch_counts_sum_to_overall_counts(spark):
    schema = "lang string, text string"
    first_batch = [("en", "a b a"), ("de", "a")]
    second_batch = [("en", "a b a"), ("en", "c")]
    count_dfs = [
        count_words(create_local_df(spark, schema, rows), ["lang"])
        for rows in (first_batch, second_batch)
    ]
    assert collect_sorted_rows(sum_counts(union_counts(*count_dfs))) == [
        ("a", 5),
        ("b", 2),
        ("c", 1),
    ]


def test_decode_utf8_replaces_invalid_bytes_like_python(spark):
    # Synthetic byte strings, most of them deliberately invalid UTF-8.
    rng = random.Random(1)
    alphabet = b"A\x80\x8f\x90\x9f\xa0\xbb\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf4\xf5\xff"
    contents = {bytes(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(3000)}
    contents |= {b"\xef\xbb\xbf" + content for content in [*contents, b"\xef\xbb\xbf"]}
    expected = {content: content.decode("utf-8-sig", "replace") for content in contents}
    assert evaluate_expression(spark, "binary", contents, text.decode_utf8) == expected


def test_split_lines_handles_lf_cr_and_crlf(spark):
    cases = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\n": ["a"],
        "a\n\n": ["a", ""],
        "a\r\rb\n\rc\x0cd": ["a", "", "b", "", "c\x0cd"],
    }
    assert evaluate_expression(spark, "string", cases, text.split_lines) == cases


def test_parses_book_filename_into_title_author_and_copy_number(spark):
    cases = {
        "Plain.txt": ("Plain", None, 0),
        "A - B - C (2).txt": ("A - B", "C", 2),
        "A (1871) - Unknown.txt": ("A (1871)", None, 0),
        "A -  unknown (123).txt": ("A", " unknown (123)", 0),
        "A.txt - .txt": ("A.txt", "", 0),
    }
    parsed = evaluate_expression(
        spark,
        "string",
        cases,
        lambda filename: F.struct(*paths.parse_book_filename(filename)),
    )
    assert parsed == cases


def test_integer_division_is_exact_for_large_and_negative_values(spark):
    values = [0, 6, 7, 8, -1, -7, -8, 2**63 - 1, -(2**63) + 1]
    floors = evaluate_expression(
        spark, "bigint", values, lambda value: arithmetic.floor_div(value, 7)
    )
    ceilings = evaluate_expression(
        spark, "bigint", values, lambda value: arithmetic.ceil_div(value, 7)
    )
    assert floors == {value: value // 7 for value in values}
    assert ceilings == {value: -(-value // 7) for value in values}


def test_calendar_fields_ignore_session_time_zone(shuffling_spark):
    year_end = datetime(2023, 12, 31, 23, tzinfo=UTC)
    timestamps_df = create_local_df(shuffling_spark, "at timestamp", [(year_end,)])
    date_funcs = [calendar.utc_date, calendar.utc_year, calendar.utc_quarter_start]
    assert collect_sorted_rows(
        timestamps_df.select(*(func("at") for func in date_funcs))
    ) == [(date(2023, 12, 31), 2023, date(2023, 10, 1))]


def test_report_lines_round_trip(spark):
    rows = [(0, "cat", 3), (1, "İz".lower(), 2**40)]
    ranked_df = create_local_df(spark, "pos bigint, word string, n bigint", rows)
    frequency_line = report_lines.format_frequency_line()
    ranked_line = report_lines.format_ranked_line()
    assert collect_sorted_rows(ranked_df.select(frequency_line, ranked_line))[0] == (
        "cat : 3",
        "#0: cat (3)",
    )
    expected = collect_sorted_rows(ranked_df.drop("pos"))
    assert (
        collect_sorted_rows(
            ranked_df.select(*report_lines.parse_frequency_line(frequency_line))
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            ranked_df.select(*report_lines.parse_ranked_line(ranked_line))
        )
        == expected
    )


@pytest.mark.parametrize(
    "line", ["", "cat: 3", "cat : -3", "cat : 3 ", "two words : 3", " : 3"]
)
def test_parse_fails_on_malformed_frequency_line(spark, line):
    lines_df = create_local_df(spark, "line string", [(line,)])
    with pytest.raises(Exception, match="report line is not"):
        lines_df.select(*report_lines.parse_frequency_line(F.col("line"))).collect()
