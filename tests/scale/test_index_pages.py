"""Test that the word index is built page by page."""

from tallyglot.jobs.word_index import LINES_PER_PAGE, read_word_index, write_word_index
from tallyglot.operators.stop_lists import create_stop_words_df
from tallyglot.runtime.session import create_local_df
from tests.support.frames import LINES_SCHEMA, collect_sorted_rows


def test_short_and_long_books_are_indexed_without_grouping_tokens(
    spark, tmp_path, written_plans
):
    later_page_line_no = 3 * LINES_PER_PAGE
    rows = [
        (1, later_page_line_no, "a"),
        (1, 2, "A the a"),
        (1, -1, "a"),
        (2, 7, "b a"),
        (2, 5, "b"),
    ]
    rows += [(2, 5, "b"), (3, 1, "4")]
    lines_df = create_local_df(spark, LINES_SCHEMA, [("x", *row) for row in rows])
    write_word_index(
        lines_df, create_stop_words_df(spark, {"x": ["the"]}), str(tmp_path)
    )
    assert collect_sorted_rows(read_word_index(spark, str(tmp_path))) == [
        ("a", 1, "x", 4, [-1, 2, later_page_line_no]),
        ("a", 2, "x", 1, [7]),
        ("b", 2, "x", 3, [5, 7]),
    ]
    assert not any("collect_set" in plan for plan in written_plans)
