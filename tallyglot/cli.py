"""Count and rank the words of multilingual books."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallyglot.jobs.folder_reports import (
    Corpus,
    write_corpus_report,
    write_language_reports,
)
from tallyglot.jobs.refresh_reports import refresh_book_reports
from tallyglot.jobs.resumable_reports import REPORT_KINDS, ReportRun
from tallyglot.operators.counting import RARE_COUNT_THRESHOLD
from tallyglot.operators.ranking import DEFAULT_TOP_K, top_words_from_texts
from tallyglot.plans.catalog import all_queries
from tallyglot.runtime.session import build_session
from tallyglot.sources.folders import DEFAULT_LANGUAGES, scan_stop_lists
from tallyglot.sources.reports import write_ranked_report
from tallyglot.sources.tables import write_table
from tallyglot.streaming.book_counts import track_folder_counts

_ARGUMENTS = {
    "--books": {"required": True, "help": "folder that holds one folder per language"},
    "--stop-lists": {
        "required": True,
        "help": "folder that holds a <Language>.txt per language",
    },
    "--output": {"required": True, "help": "folder for the results"},
    "--languages": {"nargs": "+", "default": DEFAULT_LANGUAGES, "metavar": "LANGUAGE"},
    "--words": {"type": int, "default": DEFAULT_TOP_K, "help": "length of a top list"},
    "--below": {
        "type": int,
        "default": RARE_COUNT_THRESHOLD,
        "help": "words under this count are rare",
    },
    "--extension": {"help": "count only files with this extension, such as txt"},
    "--single-file": {
        "action": "store_true",
        "help": "write the frequency list as one file",
    },
    "--kinds": {"nargs": "+", "choices": REPORT_KINDS, "default": REPORT_KINDS},
    "--afresh": {
        "action": "store_true",
        "help": "replace all reports instead of resuming",
    },
    "--leave-empty": {
        "action": "store_true",
        "help": "empty the report of a removed book instead of rewriting the folder without it",
    },
    "--interval": {
        "help": 'keep running and look for files this often, such as "1 minute"'
    },
    "--texts": {
        "required": True,
        "help": "Parquet table with a language and a text column",
    },
    "--lang-column": {"default": "lang"},
    "--text-column": {"default": "text"},
    "name": {"help": "name of the query; see the queries command"},
    "--data": {"required": True, "help": "folder that holds the input tables"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the chosen command."""
    options = _build_parser().parse_args(argv)
    options.run(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyglot", description=__doc__)
    parser.add_argument("--master", help="Spark master; not needed under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        subparser.set_defaults(run=handler)

    folder_args = ("--books", "--output", "--languages")
    table_args = (
        "--texts",
        "--lang-column",
        "--text-column",
        "--output",
        "--languages",
    )
    add_command("top", _run_top, *folder_args, "--stop-lists", "--words")
    add_command("rare", _run_rare, *folder_args, "--stop-lists", "--below")
    add_command(
        "pooled",
        _run_pooled,
        *folder_args,
        "--stop-lists",
        "--words",
        "--extension",
        "--single-file",
    )
    add_command(
        "all",
        _run_all,
        *folder_args,
        "--stop-lists",
        "--words",
        "--below",
        "--kinds",
        "--afresh",
    )
    add_command("refresh", _run_refresh, *folder_args, "--leave-empty")
    add_command("watch", _run_watch, *folder_args, "--interval")
    add_command("table", _table, *table_args, "--stop-lists", "--words")
    add_command("query", _run_query, "name", "--data", "--output")
    add_command("queries", _list_queries)
    return parser


def _create_spark_session(options: Namespace) -> SparkSession:
    return build_session(options.master)


def _build_corpus(options: Namespace) -> Corpus:
    return Corpus(options.books, options.stop_lists, options.languages)


def _run_top(options: Namespace) -> None:
    """Write a frequency file per book and each language's most frequent non-stop words."""
    write_language_reports(
        _create_spark_session(options),
        _build_corpus(options),
        options.output,
        "top",
        k=options.words,
    )


def _run_rare(options: Namespace) -> None:
    """Write a frequency file per book and rank each language's rare non-stop words."""
    write_language_reports(
        _create_spark_session(options),
        _build_corpus(options),
        options.output,
        "rare",
        below=options.below,
    )


def _run_pooled(options: Namespace) -> None:
    """Write one frequency list and one top list for all languages together."""
    write_corpus_report(
        _create_spark_session(options),
        _build_corpus(options),
        options.output,
        k=options.words,
        extension=options.extension,
        single_file=options.single_file,
    )


def _run_all(options: Namespace) -> None:
    """Write every kind of report from one count, resuming an interrupted run."""
    report_run = ReportRun(
        _create_spark_session(options),
        _build_corpus(options),
        options.output,
        options.words,
        options.below,
    )
    report_run.write(options.kinds, afresh=options.afresh)


def _run_refresh(options: Namespace) -> None:
    """Update the per-book frequency files, reading only new and modified books."""
    folder_args = (options.books, options.output, options.languages)
    refresh_book_reports(
        _create_spark_session(options), *folder_args, leave_empty=options.leave_empty
    )


def _run_watch(options: Namespace) -> None:
    """Add newly arrived books to stored language totals."""
    track_folder_counts(
        _create_spark_session(options),
        options.books,
        options.output,
        options.languages,
        options.interval,
    ).awaitTermination()


def _table(options: Namespace) -> None:
    """Write each language's most frequent non-stop words for a table of texts."""
    spark = _create_spark_session(options)
    texts = spark.read.parquet(options.texts).select(
        options.lang_column, options.text_column
    )
    stop_words = scan_stop_lists(spark, options.stop_lists, options.languages)
    ranked = top_words_from_texts(texts.toDF("lang", "text"), stop_words, options.words)
    write_ranked_report(ranked, f"{options.output}/ranked", ["lang"], single_file=True)


def _run_query(options: Namespace) -> None:
    """Run a ready-made query and write its rows to <output>/result as Parquet."""
    query = all_queries().get(options.name)
    if query is None:
        raise SystemExit(
            f"there is no query named {options.name}; see the queries command"
        )
    writes_files = "output_dir" in inspect.signature(query).parameters
    output_kwargs = {"output_dir": options.output} if writes_files else {}
    result = query(_create_spark_session(options), options.data, **output_kwargs)
    write_table(result, f"{options.output}/result").show()


def _list_queries(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
