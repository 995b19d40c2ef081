"""End-to-end tests that run the folder jobs via the CLI on a small synthetic corpus and check the output files."""

import os

import pytest

from tallyglot.cli import main
from tallyglot.jobs import refresh_reports
from tallyglot.jobs.folder_reports import Corpus, combine_corpus
from tallyglot.jobs.resumable_reports import REPORT_KINDS, ReportRun
from tallyglot.jobs.stored_counts import TOTALS
from tallyglot.plans.folders import language_report
from tallyglot.runtime.scratch import materialize
from tallyglot.runtime.session import create_local_df
from tallyglot.sources import reports
from tallyglot.sources.file_trees import list_language_folders, read_listed_files
from tallyglot.sources.folders import scan_corpus, scan_stop_lists
from tallyglot.sources.store import Store
from tallyglot.streaming.book_counts import track_folder_counts
from tests.support.frames import read_report_lines, collect_sorted_rows, write_files

LANGUAGES = ["English", "German", "French", "Ukrainian", "Spanish", "Italian", "Dutch"]
FILES = {
    "books/English/a.txt": "The cat and the hat.\n\nThe cat's 2 well-fed cats!\n",
    "books/English/b, v1.2 (x+y).txt": "  Cat, dog; DOG die",
    "books/English/notes.TXT": "upper\n",
    "books/English/index.ini": "a.txt=@a.txt,0\n",
    "books/English/sub/f.txt": "nested\n",
    "books/English/_h.txt": "hidden\n",
    "books/German/c.txt": "Die Katze hat die Straße.\r\nKATZE über Über\r\n",
    "books/French/index.ini": "vide\n",
    "books/Ukrainian/d.txt": "Кіт і м’яч, та кіт.\n",
    "books/Spanish/empty.txt": "",
    "books/Italian/digits.txt": "123 ... 456\n",
    "books/Latin/e.txt": "felis\n",
    **{f"stop/{lang}.txt": "" for lang in LANGUAGES},
    "stop/English.txt": "The\nthe\nand\ns\ncat's\ndog ",
    "stop/German.txt": "die\nhat",
    "stop/Ukrainian.txt": "та",
}


@pytest.fixture
def root(spark, tmp_path):
    folder = tmp_path / "a [b] 100%"
    write_files(folder, FILES)
    return folder


def run(root, command, *options):
    stop_list_args = (
        [] if command in ("refresh", "watch") else ["--stop-lists", f"{root}/stop"]
    )
    path_args = ["--books", f"{root}/books", "--output", f"{root}/out", *stop_list_args]
    main([command, *path_args, *options, "--languages", *LANGUAGES])


def format_frequency_lines(entries):
    return [entry.replace(":", " : ") for entry in entries.split()]


def format_ranking_lines(entries):
    return [
        f"#{pos}: {entry.replace(':', ' (')})"
        for pos, entry in enumerate(entries.split())
    ]


def list_report_folders(folder):
    return sorted(
        str(part_file.parent.relative_to(folder))
        for part_file in folder.rglob("part-*")
    )


def test_scan_reads_only_visible_files_directly_in_listed_folders(spark, root):
    books_df = scan_corpus(spark, f"{root}/books", LANGUAGES)
    all_files_df = scan_corpus(spark, f"{root}/books", LANGUAGES, extension=None)
    assert (books_df.count(), all_files_df.count()) == (8, 11)
    assert scan_corpus(spark, f"{root}/books", ["Dutch"]).count() == 0


def test_stop_words_are_lowercased_but_not_trimmed(spark, root):
    entries = collect_sorted_rows(scan_stop_lists(spark, f"{root}/stop", ["English"]))
    assert [word for _, word in entries] == ["and", "cat's", "dog ", "s", "the", "the"]


def test_top_job_writes_one_file_per_book_and_language(root):
    run(root, "top")
    assert list_report_folders(root / "out") == [
        "frequency/lang=English/file_name=a.txt",
        "frequency/lang=English/file_name=b, v1.2 (x+y).txt",
        "frequency/lang=German/file_name=c.txt",
        "frequency/lang=Ukrainian/file_name=d.txt",
        "ranked/lang=English",
        "ranked/lang=German",
        "ranked/lang=Ukrainian",
    ]
    assert read_report_lines(
        root / "out/frequency/lang=English/file_name=a.txt"
    ) == format_frequency_lines("the:3 cat:2 and:1 cats:1 fed:1 hat:1 s:1 well:1")
    assert read_report_lines(root / "out/ranked/lang=English") == format_ranking_lines(
        "cat:3 dog:2 cats:1 die:1 fed:1 hat:1 well:1"
    )
    assert read_report_lines(
        root / "out/ranked/lang=Ukrainian"
    ) == format_ranking_lines("кіт:2 м:1 яч:1 і:1")


def test_rare_job_overwrites_output_of_completed_and_interrupted_runs(root):
    stale_files = [
        "ranked/lang=Latin/part-00000.txt",
        "frequency/_temporary/0/part-00000.txt",
    ]
    write_files(root / "out", dict.fromkeys(stale_files, "stale : 1\n"))
    run(root, "rare", "--below", "3")
    assert read_report_lines(root / "out/ranked/lang=English") == format_ranking_lines(
        "dog:2 cats:1 die:1 fed:1 hat:1 well:1"
    )
    assert not any((root / "out" / stale_file).exists() for stale_file in stale_files)


def test_pooled_job_removes_stop_words_of_all_languages(root):
    run(root, "pooled")
    assert read_report_lines(root / "out/ranked") == format_ranking_lines(
        "cat:3 a:2 dog:2 katze:2 txt:2 über:2 кіт:2 cats:1 fed:1 straße:1"
    )
    run(root, "pooled", "--extension", "txt", "--words", "4", "--single-file")
    assert read_report_lines(root / "out/ranked") == format_ranking_lines(
        "cat:3 dog:2 katze:2 über:2"
    )
    assert len(read_report_lines(root / "out/combined")) == 8
    assert list_report_folders(root / "out/frequency") == ["."]
    assert read_report_lines(root / "out/frequency")[:4] == format_frequency_lines(
        "cat:3 die:3 the:3 dog:2"
    )


def test_combine_corpus_preserves_lines_starting_with_bom(spark, tmp_path):
    lines = [("\N{BYTE ORDER MARK}a",), ("\N{BYTE ORDER MARK}b",)]
    texts_df = create_local_df(spark, "text string", lines).repartition(1)
    assert collect_sorted_rows(combine_corpus(texts_df, str(tmp_path))) == lines


@pytest.mark.parametrize("command", ["top", "rare", "pooled", "all"])
def test_missing_stop_list_fails_before_writing_output(root, command):
    (root / "stop/Dutch.txt").unlink()
    with pytest.raises(FileNotFoundError, match="Dutch.txt"):
        run(root, command)
    assert not (root / "out").exists()


def test_missing_corpus_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_corpus(spark, f"{tmp_path}/mistyped")


def test_unrelated_files_in_output_folder_are_not_overwritten(root):
    write_files(root, {"out/frequency/thesis.doc": "keep me"})
    with pytest.raises(FileExistsError, match="thesis.doc"):
        run(root, "top")
    assert (root / "out/frequency/thesis.doc").read_text() == "keep me"


def test_restart_keeps_completed_reports_and_reruns_interrupted_report(
    spark, root, monkeypatch
):
    def fail_after_partial_write(ranked, path, *args, **kwargs):
        write_files(root / "out/top", {"lang=English/part-00000.txt": "#0: hal"})
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="executor lost"
    ):
        patch.setattr(reports, "write_ranked_report", fail_after_partial_write)
        run(root, "all")
    book_report_files = set((root / "out/book").rglob("part-*"))
    write_files(root, {"books/English/a.txt": "not read again"})
    run(root, "all")

    completed_run = ReportRun(
        spark, Corpus(f"{root}/books", f"{root}/stop", LANGUAGES), f"{root}/out"
    )
    assert completed_run.finished_kinds() == list(REPORT_KINDS)
    assert set((root / "out/book").rglob("part-*")) == book_report_files
    assert set(collect_sorted_rows(completed_run.summary())) >= {
        ("book", "English/a.txt", 8, 11, "the"),
        ("top", "English", 7, 10, "cat"),
        ("rare", "German", 3, 5, "katze"),
        ("corpus", "", 18, 29, "cat"),
        ("pooled", "", 10, 16, "cat"),
    }
    with pytest.raises(ValueError, match="other settings"):
        run(root, "all", "--words", "3")


def test_afresh_flag_discards_previous_run_output(root):
    run(root, "all")
    (root / "books/German/c.txt").unlink()
    write_files(root, {"books/English/a.txt": "new new new", "stop/English.txt": "dog"})
    run(root, "all", "--afresh", "--words", "2", "--kinds", "top")

    assert not list((root / "out").rglob("lang=German"))
    assert read_report_lines(root / "out/top/lang=English") == format_ranking_lines(
        "new:3 cat:1"
    )
    assert read_report_lines(root / "out/pooled") == format_ranking_lines("new:3 кіт:2")
    assert read_report_lines(root / "out/book/lang=English/file_name=a.txt") == [
        "new : 3"
    ]


def test_language_report_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        language_report(spark, awkward_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(language_report(spark, awkward_dir, str(tmp_path)))
        == first_run_rows
    )


def test_writes_reports_for_max_length_file_names(spark, root):
    file_names = [f"{'я' * 125}{suffix}.txt" for suffix in "ab"] + [
        "'" * 251 + ".txt",
        "x" * 241 + ".txt",
    ]
    write_files(
        root,
        {f"books/Dutch/{name}": "kat " * n for n, name in enumerate(file_names, 1)},
    )
    run(root, "top")
    assert len(list_report_folders(root / "out/frequency/lang=Dutch")) == len(
        file_names
    )
    assert read_report_lines(
        root / f"out/frequency/lang=Dutch/file_name={file_names[3]}"
    ) == ["kat : 4"]
    run(root, "refresh")
    summary_df = refresh_reports.read_refresh_summary(spark, f"{root}/out")
    first_lines = dict(summary_df.select("file_path", "first_line").collect())
    assert [first_lines[f"Dutch/{name}"] for name in file_names] == [
        f"kat : {n}" for n in range(1, 5)
    ]


@pytest.mark.parametrize("split_bytes", [1, 4, 1000])
def test_listed_files_are_read_exactly_once_across_splits(spark, tmp_path, split_bytes):
    text = "één\n\nab\r\na much longer line\nend"
    write_files(tmp_path, {"Dutch/a.txt": text, "Dutch/empty.txt": ""})
    files_df = list_language_folders(spark, str(tmp_path), ["Dutch"])
    chunks = read_listed_files(files_df, str(tmp_path), split_bytes).collect()
    lines = [line for chunk in chunks for line in chunk.text.splitlines(keepends=True)]
    assert sorted(lines) == sorted(text.splitlines(keepends=True))


def rewrite_preserving_size_and_mtime(path):
    """Overwrite a file while preserving its size and mtime, so tests can detect a re-read."""
    original_stat = path.stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_refresh_processes_only_changed_files(root, monkeypatch):
    def list_then_delete_unchanged(*args):
        listing_df = materialize(list_language_folders(*args))
        for unchanged_path in ("English/a.txt", "Ukrainian/d.txt"):
            (root / "books" / unchanged_path).unlink()
        return listing_df

    english_dir = root / "out/frequency/lang=English"
    run(root, "refresh")
    original_part_files = list((english_dir / "file_name=a.txt").glob("part-*"))
    monkeypatch.setattr(
        refresh_reports, "list_language_folders", list_then_delete_unchanged
    )
    write_files(root, {"books/English/new.txt": "new", "books/German/c.txt": "neu neu"})
    os.utime(root / "books/German/c.txt", (1_000, 1_000))
    run(root, "refresh")

    assert list((english_dir / "file_name=a.txt").glob("part-*")) == original_part_files
    assert read_report_lines(english_dir / "file_name=new.txt") == ["new : 1"]
    assert read_report_lines(root / "out/frequency/lang=German/file_name=c.txt") == [
        "neu : 2"
    ]


def test_refresh_deletes_reports_of_removed_or_emptied_books(spark, root):
    run(root, "refresh")
    rewrite_preserving_size_and_mtime(root / "books/English/a.txt")
    (root / "books/English/b, v1.2 (x+y).txt").unlink()
    write_files(root, {"books/German/c.txt": "42"})
    run(root, "refresh")

    assert list_report_folders(root / "out/frequency") == [
        "lang=English/file_name=a.txt",
        "lang=Ukrainian/file_name=d.txt",
    ]
    assert collect_sorted_rows(
        refresh_reports.read_refresh_summary(spark, f"{root}/out")
    ) == [
        ("English/a.txt", "kept", 8, "the : 3"),
        ("English/b, v1.2 (x+y).txt", "dropped", 0, None),
        ("German/c.txt", "kept", 0, None),
        ("Italian/digits.txt", "kept", 0, None),
        ("Spanish/empty.txt", "kept", 0, None),
        ("Ukrainian/d.txt", "kept", 5, "кіт : 2"),
    ]


def test_refresh_can_drop_book_without_rewriting_other_reports(spark, root):
    run(root, "refresh")
    other_report_files = set((root / "out/frequency/lang=English").rglob("part-*"))
    (root / "books/German/c.txt").unlink()
    run(root, "refresh", "--leave-empty")

    assert (
        set((root / "out/frequency/lang=English").rglob("part-*")) == other_report_files
    )
    assert read_report_lines(root / "out/frequency/lang=German/file_name=c.txt") == []
    summary_df = refresh_reports.read_refresh_summary(spark, f"{root}/out")
    assert ("German/c.txt", "dropped", 0, None) in collect_sorted_rows(summary_df)


def test_refresh_recovers_from_failure_before_reports_are_written(root, monkeypatch):
    def fail_write(*args, **kwargs):
        raise RuntimeError("executor lost")

    run(root, "refresh")
    write_files(root, {"books/English/new.txt": "new"})
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="executor lost"
    ):
        patch.setattr(reports, "write_frequency_report", fail_write)
        run(root, "refresh")
    run(root, "refresh")
    assert read_report_lines(root / "out/frequency/lang=English/file_name=new.txt") == [
        "new : 1"
    ]


def test_watch_counts_each_file_once_regardless_of_mtime(spark, root):
    run(root, "watch")
    write_files(
        root, {"books/English/late.txt": "cat cat", "books/Dutch/first.txt": "kat"}
    )
    os.utime(root / "books/Dutch/first.txt", (1_000, 1_000))
    run(root, "watch")
    run(root, "watch")
    totals_df = (
        Store(spark, f"{root}/out")
        .read(TOTALS)
        .filter("word IN ('cat', 'kat', 'nested')")
    )
    assert collect_sorted_rows(totals_df) == [
        ("Dutch", "kat", 1, 1),
        ("English", "cat", 5, 3),
    ]


def test_file_backlog_is_processed_in_multiple_batches(spark, root):
    query = track_folder_counts(
        spark, f"{root}/books", f"{root}/out", LANGUAGES, files_per_batch=4
    )
    query.awaitTermination()
    store = Store(spark, f"{root}/out")
    assert store.batch_id >= 2
    assert collect_sorted_rows(store.read(TOTALS).filter("word = 'cat'")) == [
        ("English", "cat", 3, 2)
    ]


def test_table_command_ranks_words_with_custom_column_names(spark, root, tmp_path):
    texts_df = create_local_df(
        spark, "tongue string, body string", [("German", "die Katze"), (None, "x")]
    )
    texts_df.write.parquet(f"{tmp_path}/texts")
    column_args = [
        "--lang-column",
        "tongue",
        "--text-column",
        "body",
        "--languages",
        "German",
    ]
    path_args = ["--texts", f"{tmp_path}/texts", "--stop-lists", f"{root}/stop"]
    main(["table", *path_args, "--output", f"{root}/out", *column_args])
    assert read_report_lines(root / "out/ranked/lang=German") == ["#0: katze (1)"]


def test_query_command_writes_result_alongside_query_output_files(
    spark, awkward_dir, tmp_path
):
    main(
        [
            "query",
            "word_counts_by_book",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").columns == [
        "book_id",
        "word",
        "lang",
        "n",
    ]
    assert (tmp_path / "book_counts/lang=English").is_dir()
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_lines")
    assert collect_sorted_rows(rejected_df) == [(99, 1, "orphan line without a book")]
