"""Detect and remove benchmark contamination in training text.

Tasks tokenize the benchmark items and compile them into suffix automata, which are written to the
shared scratch directory. Each task streams its documents through all automata, so the corpus is
read once and never shuffled. A match must reach either the length threshold, ``min_words``, or the
coverage threshold, ``min_coverage`` of an item's words.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyglot.llm.columns import unique_column_name, sanitize_text
from tallyglot.llm.suffix_automaton import SuffixAutomaton
from tallyglot.llm.words import TokenizedTexts, pieces
from tallyglot.runtime.filesystem import to_arrow_uri, list_names
from tallyglot.runtime.scratch import new_scratch_path

_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "start", "end")}
)
_MATCH_TYPE = pa.struct(
    {
        "longest": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
        "rest": pa.string(),
        "rest_matches": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "match": _MATCH_TYPE})
# Partitions are balanced by row count, not text length, so leave headroom for each to fit one shard.
_SHARD_FILL_RATIO = 0.9


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds and the maximum amount of benchmark text per automaton.

    ``shard_chars`` bounds how much a task holds in memory at once. A larger benchmark is sharded
    into several automata that scan each batch of texts in sequence, with the same result.
    """

    min_words: int = 10
    min_coverage: float = 1.0
    shard_chars: int = 4_000_000

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_words must be positive and min_coverage within (0, 1]"
            )

    def window_words(self, item_words: int) -> int:
        """Return the number of consecutive words needed to match an item of the given length."""
        return min(self.min_words, math.ceil(self.min_coverage * item_words))


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    limits: MatchLimits = MatchLimits(),
) -> DataFrame:
    """Report the overlap of each ``doc_id, text`` row with the ``item_id, text`` benchmark rows.

    The output columns are ``doc_id``, ``n_words``, ``n_hit`` (number of matched words),
    ``longest_match`` (in words, 0 if there is no match), ``item_ids`` (sorted, distinct strings)
    and ``spans`` (merged matches as zero-based, end-exclusive word and code point offsets).

    Null and empty texts have no words, and such items never match. Duplicate rows and null ids are
    reported normally. An item with a null id still matches but is omitted from ``item_ids``.
    """
    shard_uris = _write_matcher_shards(benchmark_df, limits)
    scanned_df = documents_df.select(
        "doc_id", _scan_text(F.col("text"), shard_uris).alias("scan")
    )
    scan, match = F.col("scan"), F.col("scan.match")
    return scanned_df.select(
        "doc_id",
        "scan.n_words",
        _count_matched_words(scan).alias("n_hit"),
        F.coalesce(match.longest, F.lit(0)).alias("longest_match"),
        F.coalesce(match.item_ids, F.array()).alias("item_ids"),
        F.coalesce(match.spans, F.array()).alias("spans"),
    )


def remove_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    limits: MatchLimits = MatchLimits(),
    max_hit_ratio: float = 0.5,
    length_column: str | None = None,
) -> DataFrame:
    """Return ``documents_df`` with every matching span removed from ``text``.

    A document is dropped if matches cover more than ``max_hit_ratio`` of its words, or if removing
    a span creates a new match. Rows without a match, including null and empty texts, are unchanged.
    ``length_column`` names a column to update with the new length of each modified text.
    """
    scan_col = unique_column_name(documents_df, "scan")
    rescan_col = unique_column_name(documents_df, "rescan")
    scan = F.col(scan_col)
    shard_uris = _write_matcher_shards(benchmark_df, limits)
    scanned_df = documents_df.withColumn(
        scan_col, _scan_text(F.col("text"), shard_uris)
    )
    within_hit_limit = _count_matched_words(scan) <= max_hit_ratio * scan.n_words
    retained_df = scanned_df.where(
        within_hit_limit & ~scan.match.rest_matches.eqNullSafe(True)
    )
    # Only the last shard has checked the text left after all removals, so rescan with the others.
    if earlier_shards := shard_uris[:-1]:
        rescanned_df = retained_df.withColumn(
            rescan_col, _scan_text(scan.match.rest, earlier_shards)
        )
        retained_df = rescanned_df.where(F.col(rescan_col).match.isNull())
    updates = {"text": scan.match.rest}
    if length_column in documents_df.columns:
        updates[length_column] = F.length(scan.match.rest)
    updated_columns = {name: F.coalesce(value, name) for name, value in updates.items()}
    return retained_df.withColumns(updated_columns).drop(scan_col, rescan_col)


def _count_matched_words(scan: Column) -> Column:
    spans = F.coalesce(scan.match.spans, F.array())
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda acc, span: acc + span.end_word - span.first_word
    )


def _write_matcher_shards(benchmark_df: DataFrame, limits: MatchLimits) -> list[str]:
    """Build and write one matcher per shard on the executors, and return the file URIs."""

    def build_matchers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, limits.shard_chars):
            yield pa.record_batch(
                {"matcher": [cloudpickle.dumps(_Matcher(shard, limits))]}
            )

    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    items_df = items_df.where(F.col("text") != "")
    n_items, n_chars = items_df.agg(F.count("*"), F.sum(F.length("text"))).first()
    n_partitions = (
        min(n_items, math.ceil(n_chars / (_SHARD_FILL_RATIO * limits.shard_chars)))
        if n_items
        else 1
    )
    spark = benchmark_df.sparkSession
    output_dir = new_scratch_path(spark, "automata")
    matchers_df = items_df.repartition(n_partitions).mapInArrow(
        build_matchers, "matcher binary"
    )
    matchers_df.write.option("maxRecordsPerFile", 1).parquet(output_dir)
    file_names = [
        name for name in list_names(spark, output_dir) if name.endswith(".parquet")
    ]
    return [to_arrow_uri(spark, f"{output_dir}/{name}") for name in file_names]


def _iter_shards(
    batches: Iterator[pa.RecordBatch], max_chars: int
) -> Iterator[list[dict]]:
    """Group items into shards of at most ``max_chars``. An oversized item gets its own shard."""
    shard, n_chars = [], 0
    for item in (item for batch in batches for item in batch.to_pylist()):
        if shard and n_chars + len(item["text"]) > max_chars:
            yield shard
            shard, n_chars = [], 0
        shard.append(item)
        n_chars += len(item["text"])
    if shard:
        yield shard


def _read_matchers(uri: str) -> list["_Matcher"]:
    filesystem, path = FileSystem.from_uri(uri)
    with pq.ParquetFile(path, filesystem=filesystem) as file:
        return [
            cloudpickle.loads(pickled.as_buffer()) for pickled in file.read()["matcher"]
        ]


def _scan_text(text: Column, shard_uris: list[str]) -> Column:
    """Return the word count of ``text`` and its matches, merged across all shards."""

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read_cached = lru_cache(maxsize=1)(_read_matchers)
        for texts in batches:
            chunks = [texts[chunk_slice] for chunk_slice in pieces(texts)]
            results, prior_matches = [], [
                pa.nulls(len(chunk), _MATCH_TYPE) for chunk in chunks
            ]
            for matcher in (
                matcher for uri in shard_uris for matcher in read_cached(uri)
            ):
                results = list(map(matcher.scan, chunks, prior_matches))
                prior_matches = [result.field("match") for result in results]
            yield from results or map(
                _Matcher([], MatchLimits()).scan, chunks, prior_matches
            )

    # Mark the UDF nondeterministic so Spark does not inline it into each filter on its result.
    return scan.asNondeterministic()(sanitize_text(text))


class _Matcher:
    """Matches texts against one shard of the benchmark."""

    def __init__(self, items: list[dict], limits: MatchLimits):
        words = TokenizedTexts(
            pa.array([item["text"] for item in items], pa.large_string())
        )
        window_sizes = [limits.window_words(count) for count in words.counts.tolist()]
        encoded_items = [
            words.codes[a:b].tolist() for a, b in zip(words.bounds, words.bounds[1:])
        ]
        self._item_ids = [item["item_id"] for item in items]
        self._vocabulary = words.vocabulary
        self._automaton = SuffixAutomaton(encoded_items, window_sizes)
        # The last entry is for out-of-vocabulary words, which never appear in a window.
        self._shortest_window = np.full(len(words.vocabulary) + 1, limits.min_words)
        word_window_sizes = np.array(window_sizes, np.int64)[words.text_numbers]
        np.minimum.at(self._shortest_window, words.codes, word_window_sizes)

    def scan(self, texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        """Count the words in ``texts`` and merge this shard's matches with ``prior_matches``."""
        words = TokenizedTexts(texts)
        matches = prior_matches.to_pylist()
        for text_idx, hits in self._windows_by_text(words).items():
            prior = matches[text_idx] or {"longest": 0, "spans": [], "item_ids": []}
            hit_starts, hit_ends, windows, lengths = zip(*hits)
            items = {
                item
                for window in set(windows)
                for item in self._automaton.items_with(window)
            }
            item_ids = {
                *prior["item_ids"],
                *(self._item_ids[item] for item in items),
            } - {None}
            spans = [(span["first_word"], span["end_word"]) for span in prior["spans"]]
            starts, ends = _merge_spans([*spans, *zip(hit_starts, hit_ends)])
            char_starts, char_ends = words.char_spans(
                starts + words.bounds[text_idx], ends + words.bounds[text_idx]
            )
            text = texts[text_idx].as_py()
            matches[text_idx] = {
                "longest": max(prior["longest"], *lengths),
                "spans": [
                    dict(zip(_SPAN_TYPE.names, span))
                    for span in zip(starts, ends, char_starts, char_ends)
                ],
                "item_ids": sorted(item_ids),
                "rest": "".join(
                    text[a:b] for a, b in zip([0, *char_ends], [*char_starts, None])
                ),
            }
        non_null_matches = [match for match in matches if match]
        residual_hits = self._windows_by_text(
            TokenizedTexts(pa.array([m["rest"] for m in non_null_matches], pa.string()))
        )
        for index, match in enumerate(non_null_matches):
            match["rest_matches"] = index in residual_hits
        columns = [pa.array(words.counts), pa.array(matches, _MATCH_TYPE)]
        return pa.StructArray.from_arrays(columns, _SCAN_RESULT_TYPE.names)

    def _windows_by_text(self, words: TokenizedTexts) -> dict[int, list]:
        """Return the matching windows, keyed by text index.

        Out-of-vocabulary words reset the automaton, so only runs of known words that are long
        enough to contain a window are scanned.
        """
        code_map = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        codes = code_map[words.codes]
        starts, ends = words.runs(codes >= 0)
        is_candidate = ends - starts >= np.minimum.reduceat(
            self._shortest_window[codes], starts
        )
        hits = defaultdict(list)
        for start, end in zip(
            starts[is_candidate].tolist(), ends[is_candidate].tolist()
        ):
            for a, b, window, match_length in self._automaton.windows_in(
                codes[start:end].tolist()
            ):
                text_idx = int(words.text_numbers[start])
                offset = start - int(words.bounds[text_idx])
                hits[text_idx].append((a + offset, b + offset, window, match_length))
        return hits


def _merge_spans(spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans, and return the resulting starts and ends."""
    starts, ends = np.array(sorted(spans)).T
    running_max_end = np.maximum.accumulate(ends)
    has_gap = starts[1:] > running_max_end[:-1]
    return starts[np.append(True, has_gap)], running_max_end[np.append(has_gap, True)]
