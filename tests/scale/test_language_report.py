"""Test that the language report runs all per-file work on executors."""

from tallyglot.jobs.folder_reports import Corpus, count_book_words
from tallyglot.operators.counting import count_words
from tallyglot.plans.folders import language_report
from tallyglot.sources import folders, reports
from tests.support.frames import collect_sorted_rows


def test_books_and_reports_bypass_driver(spark, awkward_dir, tmp_path, written_plans):
    assert not language_report(spark, awkward_dir, str(tmp_path)).isEmpty()
    word_count_plans = [plan for plan in written_plans if "regexp_extract_all" in plan]
    assert word_count_plans and not any(
        "FileScan text" in plan for plan in word_count_plans
    )
    assert {path.name for path in (tmp_path / "book").rglob("part-*.txt")} == {
        "part-00000.txt"
    }


def test_whole_file_counts_of_short_books_match_per_line_counts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "TEXT_BYTES_PER_ROW", 100)
    # The invalid bytes are synthetic test data.
    books = {
        "cases.txt": "\ufeffΟΔΟΣ Σ ΑΣ'Α İz ǅ ẞ\r\nοδος 1 a-A\rb".encode(),
        "broken.txt": b"ab\xffcd \xe2\x82\nab\xd0",
        "digits.txt": b"12 3\n",
        "empty.txt": b"",
        "long.txt": b"One two one\n" * 20,
    }
    (tmp_path / "x").mkdir()
    for name, content in books.items():
        (tmp_path / "x" / name).write_bytes(content)
    lines_df, short_books_df = folders.scan_books(spark, str(tmp_path), ["x"])
    assert (lines_df.count(), short_books_df.count()) == (20, 3)
    expected_df = count_words(
        folders.scan_corpus(spark, str(tmp_path), ["x"]), folders.FILE
    )
    assert collect_sorted_rows(
        count_book_words(spark, Corpus(str(tmp_path), "", ["x"]))
    ) == collect_sorted_rows(expected_df)


def test_reports_are_sorted_regardless_of_input_partitioning(spark, tmp_path):
    counts_df = spark.range(0, 300, 1, 4).selectExpr(
        "string(if(id < 200, id div 40, 5 + id % 3)) AS book",
        "translate(string(id * 7 % 300), '0123456789', 'zéaяbcd𐐨ｅf') AS word",
        "1 + id % 13 AS n",
    )
    path = str(tmp_path / "reports")
    reports.write_frequency_report(
        counts_df, path, ["book"], single_file=True, mostly_adjacent=True
    )
    sorted_rows = sorted(counts_df.collect(), key=lambda row: (-row.n, row.word))
    for book in map(str, range(8)):
        text = (tmp_path / "reports" / f"book={book}" / "part-00000.txt").read_text(
            "utf-8"
        )
        assert text == "".join(
            f"{row.word} : {row.n}\n" for row in sorted_rows if row.book == book
        )
