"""Generate all five kinds of report in a single resumable run.

Word counts are computed once and stored in a table, from which every report is derived. Each
completed step writes a marker file. A later run with the same output directory skips those steps
and reruns the rest, overwriting any partial output. Setting ``afresh`` starts a new run, which
invalidates all earlier markers and so overwrites every count and report.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.functions.report_lines import parse_frequency_line, parse_ranked_line
from tallyglot.jobs.folder_reports import Corpus, count_book_words
from tallyglot.operators import ranking
from tallyglot.operators.counting import RARE_COUNT_THRESHOLD, sum_counts
from tallyglot.operators.ranking import DEFAULT_TOP_K
from tallyglot.runtime import filesystem
from tallyglot.sources import folders, reports
from tallyglot.sources.folders import FILE, scan_stop_lists
from tallyglot.sources.tables import write_table

# Maps each report kind to the schema of its key columns and its line parser.
_REPORT_FORMATS = {
    "book": ("lang string, file_name string", parse_frequency_line),
    "top": ("lang string", parse_ranked_line),
    "rare": ("lang string", parse_ranked_line),
    "corpus": ("", parse_frequency_line),
    "pooled": ("", parse_ranked_line),
}
REPORT_KINDS = tuple(_REPORT_FORMATS)


@dataclass
class ReportRun:
    """A resumable run that writes each kind of report for a corpus to ``<output_dir>/<kind>``."""

    spark: SparkSession
    corpus: Corpus
    output_dir: str
    k: int = DEFAULT_TOP_K
    below: int = RARE_COUNT_THRESHOLD

    def write(
        self, kinds: Sequence[str] = REPORT_KINDS, *, afresh: bool = False
    ) -> None:
        """Write the requested report kinds, skipping those that are already complete.

        With ``afresh``, earlier progress is ignored and the settings may differ. Any other kinds
        in the output directory are then rewritten as well, so that no report is left stale.
        """
        writers = {
            "book": self._write_book,
            "top": self._write_top,
            "rare": self._write_rare,
            "corpus": self._write_corpus,
            "pooled": self._write_pooled,
        }
        self._open_record(afresh)
        existing = filesystem.list_names(self.spark, self.output_dir) if afresh else []
        for kind in dict.fromkeys(
            [*kinds, *(kind for kind in REPORT_KINDS if kind in existing)]
        ):
            self._once(kind, writers[kind])

    def finished_kinds(self) -> list[str]:
        """Return the kinds whose reports are complete."""
        return [
            kind
            for kind in REPORT_KINDS
            if filesystem.exists(self.spark, self._record(kind))
        ]

    def summary(self) -> DataFrame:
        """Read back each completed report as ``kind, subject, n_lines, total, first_word``."""
        kinds = self.finished_kinds()
        if not kinds:
            raise FileNotFoundError(f"no finished report in {self.output_dir}")
        return reduce(DataFrame.unionByName, map(self._summarize, kinds))

    def _summarize(self, kind: str) -> DataFrame:
        (key_schema, parse_line), path = (
            _REPORT_FORMATS[kind],
            f"{self.output_dir}/{kind}",
        )
        lines = reports.read_numbered_report(
            self.spark, path, key_schema, single_file=kind == "book"
        )
        keys = lines.columns[:-2]
        # Group by the first word so that this aggregation is purely numeric and needs no sort.
        report_stats = (
            lines.select(*keys, "pos", *parse_line(F.col("line")))
            .groupBy(
                *keys, F.when(F.col("pos") == 0, F.col("word")).alias("first_word")
            )
            .agg(F.count("*").alias("n_lines"), F.sum("n").alias("total"))
            .groupBy(F.lit(kind).alias("kind"), *keys)
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.sum("total").alias("total"),
                F.max("first_word").alias("first_word"),
            )
        )
        return reports.restore_full_file_names(report_stats, path).select(
            "kind",
            F.concat_ws("/", *keys).alias("subject"),
            "n_lines",
            "total",
            "first_word",
        )

    def _latest_run(self) -> int:
        names = filesystem.list_names(self.spark, f"{self.output_dir}/_runs")
        return max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )

    def _record(self, step: str) -> str:
        return f"{self.output_dir}/_runs/{self._latest_run()}/{step}"

    def _once(self, step: str, write: Callable[[str], object]) -> str:
        path = f"{self.output_dir}/{step}"
        if not filesystem.exists(self.spark, self._record(step)):
            write(path)
            filesystem.publish_small_file(self.spark, self._record(step), "")
        return path

    def _stored(self, step: str, compute: Callable[[], DataFrame]) -> DataFrame:
        path = self._once(step, lambda output_path: write_table(compute(), output_path))
        return self.spark.read.parquet(filesystem.escape_glob(path))

    def _open_record(self, afresh: bool) -> None:
        folders.require_folder(self.spark, self.corpus.books_dir)
        folders.require_stop_lists(
            self.spark, self.corpus.stop_lists_dir, self.corpus.languages
        )
        settings = json.dumps({**asdict(self.corpus), "k": self.k, "below": self.below})
        runs_dir = f"{self.output_dir}/_runs"
        latest_run = self._latest_run()
        if afresh or not latest_run:
            filesystem.publish_small_file(
                self.spark, f"{runs_dir}/{latest_run + 1}.json", settings
            )
            return
        saved_settings = filesystem.read_small_file(
            self.spark, f"{runs_dir}/{latest_run}.json"
        )
        if saved_settings != settings:
            raise ValueError(
                f"{self.output_dir} holds a run with other settings: {saved_settings}"
            )

    @property
    def _stop_words(self) -> DataFrame:
        return scan_stop_lists(
            self.spark, self.corpus.stop_lists_dir, self.corpus.languages
        )

    @property
    def _book_counts(self) -> DataFrame:
        return self._stored(
            "book_counts", lambda: count_book_words(self.spark, self.corpus)
        )

    @property
    def _totals(self) -> DataFrame:
        return self._stored("totals", lambda: sum_counts(self._book_counts, ["lang"]))

    def _write_book(self, path: str) -> None:
        counts = self._book_counts
        reports.write_frequency_report(
            counts, path, FILE, single_file=True, mostly_adjacent=True
        )

    def _write_top(self, path: str) -> None:
        ranked = ranking.top_content_words(self._totals, self._stop_words, self.k)
        reports.write_ranked_report(ranked, path, ["lang"], single_file=True)

    def _write_rare(self, path: str) -> None:
        rare_words = ranking.rare_content_words(
            self._totals, self._stop_words, self.below
        )
        reports.write_ranking(rare_words, path, ["lang"])

    def _write_corpus(self, path: str) -> None:
        reports.write_frequency_report(sum_counts(self._totals), path)

    def _write_pooled(self, path: str) -> None:
        ranked = ranking.top_pooled_words(
            sum_counts(self._totals), self._stop_words, self.k
        )
        reports.write_ranked_report(ranked, path, single_file=True)
