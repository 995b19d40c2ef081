"""Read and write text reports.

A report is a folder of UTF-8 part files, ordered by file name. With ``keys``, there is one report
per group, in partition folders such as ``lang=English/file_name=a.txt``. A report is written by
multiple tasks unless ``single_file`` requests exactly one file.

A ``file_name`` that is too long for a folder name is replaced with a prefix and a hash. The
``_long_names`` Parquet table next to the reports maps these back to the full names.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyglot.functions.report_lines import (
    format_frequency_line,
    parse_rank,
    format_ranked_line,
)
from tallyglot.operators.joins import attach, reverse_sort_keys
from tallyglot.operators.ordering import add_presorted_row_numbers, numbered_in_order
from tallyglot.operators.ranking import frequency_sort_order
from tallyglot.runtime.filesystem import (
    PLAIN_LOCAL_FILES,
    arrow_can_open,
    exists,
    list_names,
    escape_glob,
)
from tallyglot.runtime.session import (
    get_batched_listing_settings,
    session_settings,
    get_parallelism,
)
from tallyglot.sources.outputs import (
    LONG_NAMES_FOLDER,
    safe_overwrite_writer,
    restore_empty_keys,
)
from tallyglot.sources.report_files import (
    PARTITION_ESCAPE_PATTERN,
    read_group_files,
    write_group_files,
)

_MAX_NAME_BYTES = 255 - len("file_name=")


def write_frequency_report(
    counts: DataFrame,
    path: str,
    keys: Sequence[str] = (),
    *,
    single_file: bool = False,
    keep_others: bool = False,
    mostly_adjacent: bool = False,
) -> None:
    """Write ``word : n`` lines in descending order of frequency.

    Overwrites all reports at ``path``, or with ``keep_others`` only the groups present in
    ``counts``. Counts keyed by ``file_name`` are read twice and should be materialized.
    ``mostly_adjacent`` speeds up single-file output when most groups' rows are contiguous, without
    changing the result.
    """
    rows = (
        counts.withColumn("file_name", _partition_name_expr())
        if "file_name" in keys
        else counts
    )
    if (
        keys
        and single_file
        and not keep_others
        and arrow_can_open(counts.sparkSession, path)
    ):
        sort_lines = (
            _sort_packed_lines_by_group if mostly_adjacent else _sort_lines_by_group
        )
        write_group_files(sort_lines(rows, keys), path, keys)
    else:
        lines = _repartition_and_sort(
            rows, keys, frequency_sort_order(), single_file
        ).select(*keys, format_frequency_line())
        write_lines(lines, path, keys, keep_others=keep_others)
    if "file_name" in keys:
        _record_long_names(counts, path)


def truncate_book_reports(files: DataFrame, path: str) -> None:
    """Overwrite the report of each ``lang, file_name`` with an empty file, keeping all others."""
    null_rows = files.select(
        "lang", _partition_name_expr().alias("file_name"), F.lit(None).cast("string")
    )
    writer = safe_overwrite_writer(null_rows, path).options(
        **PLAIN_LOCAL_FILES, extension="txt"
    )
    # Unlike the text format, CSV writes no line break for a row that is a single null.
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        "lang", "file_name"
    ).csv(path)


def write_ranking(counts: DataFrame, path: str, keys: Sequence[str] = ()) -> None:
    """Rank all words and write them in the ``write_ranked_report`` format, using a single sort."""
    with numbered_in_order(counts, keys, frequency_sort_order()) as ranked:
        write_lines(ranked.select(*keys, format_ranked_line()), path, keys)


def write_ranked_report(
    ranked: DataFrame, path: str, keys: Sequence[str] = (), *, single_file: bool = False
) -> None:
    """Write ``#pos: word (n)`` lines ordered by ``pos``, overwriting all reports at ``path``."""
    lines = _repartition_and_sort(ranked, keys, [F.asc("pos")], single_file).select(
        *keys, format_ranked_line()
    )
    write_lines(lines, path, keys)


def write_lines(
    lines: DataFrame, path: str, keys: Sequence[str] = (), *, keep_others: bool = False
) -> None:
    """Write the single non-key column of ``lines`` as text, preserving row order."""
    writer = (
        safe_overwrite_writer(lines, path)
        .options(**PLAIN_LOCAL_FILES)
        .partitionBy(*keys)
    )
    if keep_others:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.text(path)


def read_report(spark: SparkSession, path: str, key_schema: str = "") -> DataFrame:
    """Return the key columns and each ``line``. ``key_schema`` is DDL, e.g. ``"lang string"``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no report at {path}")
    schema = StructType.fromDDL(
        f"{key_schema}, value string" if key_schema else "value string"
    )
    keys = schema.names[:-1]
    if keys and not any("=" in name for name in list_names(spark, path)):
        null_keys = {key: F.lit(None).cast(schema[key].dataType) for key in keys}
        df = spark.read.text([]).withColumns(null_keys)
    else:
        with session_settings(spark, get_batched_listing_settings(spark)):
            df = (
                spark.read.options(**PLAIN_LOCAL_FILES)
                .schema(schema)
                .text(escape_glob(path))
            )
    return restore_empty_keys(df, keys).select(*keys, F.col("value").alias("line"))


def read_numbered_report(
    spark: SparkSession, path: str, key_schema: str = "", *, single_file: bool = False
) -> DataFrame:
    """Read like ``read_report``, adding ``pos``, the zero-based line number within each report.

    ``single_file`` reports are listed and read on the executors, to scale to any number of groups.
    """
    if (
        key_schema
        and single_file
        and exists(spark, path)
        and arrow_can_open(spark, path)
    ):
        return read_group_files(spark, path, key_schema)
    lines = read_report(spark, path, key_schema)
    keys = lines.columns[:-1]
    return add_presorted_row_numbers(lines, keys, file_split_key()).select(
        *keys, "pos", "line"
    )


def read_ranked_report(
    spark: SparkSession, path: str, key_schema: str = ""
) -> DataFrame:
    """Read like ``read_numbered_report``, but parse ``pos`` from the rank in each line."""
    lines = read_report(spark, path, key_schema)
    return lines.select(*lines.columns[:-1], parse_rank(F.col("line")), "line")


def restore_full_file_names(rows: DataFrame, path: str) -> DataFrame:
    """Restore each ``file_name`` that was shortened when writing the reports at ``path``."""
    spark = rows.sparkSession
    lookup_path = f"{path}/{LONG_NAMES_FOLDER}"
    if not exists(spark, lookup_path):
        return rows
    joined = attach(
        rows, spark.read.parquet(escape_glob(lookup_path)), ["file_name"], how="left"
    )
    return joined.withColumn("file_name", F.coalesce("full_name", "file_name")).select(
        *rows.columns
    )


def file_split_key() -> Column:
    """Return a key identifying the file split of a ``read_report`` row. It sorts in report order."""
    name = F.col("_metadata.file_name")
    return F.struct(F.length(name), name, F.col("_metadata.file_block_start"))


def _partition_name_expr() -> Column:
    name = F.col("file_name")
    size = F.octet_length("file_name")
    escaped_size = size + 2 * F.regexp_count(name, F.lit(PARTITION_ESCAPE_PATTERN))
    within_limit = (3 * size <= _MAX_NAME_BYTES) | (escaped_size <= _MAX_NAME_BYTES)
    return F.when(within_limit, name).otherwise(
        F.concat_ws("~", name.substr(1, 40), F.sha2(name, 256))
    )


def _record_long_names(counts: DataFrame, path: str) -> None:
    names = (
        counts.select("file_name")
        .distinct()
        .select(_partition_name_expr(), "file_name")
    )
    shortened = names.toDF("file_name", "full_name").filter("file_name != full_name")
    if not shortened.isEmpty():
        shortened.write.mode("append").parquet(f"{path}/{LONG_NAMES_FOLDER}")


def _sort_lines_by_group(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return sorted frequency lines, contiguous per group. Sorting by key hash first is faster."""
    partitioned = counts.repartition(get_parallelism(counts.sparkSession), *keys)
    ordered = partitioned.sortWithinPartitions(
        F.xxhash64(*keys), *keys, *frequency_sort_order()
    )
    return ordered.select(*keys, format_frequency_line())


def _sort_packed_lines_by_group(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``_sort_lines_by_group``, but sort and pack each run of rows before the shuffle.

    Consecutive rows of a group are shuffled as one string. A group with a single run needs no
    further sorting. Groups with multiple runs are split back into lines for Spark to sort.
    """

    def pack_runs(batches):
        for batch in (batch for batch in batches if len(batch)):
            key_changes = [
                pc.not_equal(batch[k][1:], batch[k][:-1]).to_numpy(False) for k in keys
            ]
            is_run_start = np.append(True, np.any(key_changes, axis=0))
            rows = batch.select(["n", "word"]).append_column(
                "run", pa.array(np.cumsum(is_run_start))
            )
            rows = rows.sort_by(
                [("run", "ascending"), ("n", "descending"), ("word", "ascending")]
            )
            lines = pc.binary_join_element_wise(
                rows["word"], rows["n"].cast(pa.string()), " : "
            )
            starts = np.flatnonzero(is_run_start)
            runs = pa.LargeListArray.from_arrays(np.append(starts, len(batch)), lines)
            yield batch.select(keys).take(starts).append_column(
                "text", pc.binary_join(runs, "\n")
            )

    key_cols = (
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias(key) for key in keys
    )
    schema = ", ".join(f"{name} string" for name in (*keys, "text"))
    packed = counts.select(*key_cols, "word", "n").mapInArrow(pack_runs, schema)
    has_multiple_runs = F.col("is_cut")
    line = F.col("line")
    lines = F.when(has_multiple_runs, F.split("text", "\n")).otherwise(F.array("text"))
    n = F.when(has_multiple_runs, F.substring_index(line, " ", -1).cast("long"))
    word = F.when(has_multiple_runs, F.substring_index(line, " : ", 1))
    return (
        packed.repartition(get_parallelism(counts.sparkSession), *keys)
        .withColumn(
            "is_cut",
            F.count("*").over(Window.partitionBy(*reverse_sort_keys(keys))) > 1,
        )
        .select(*keys, has_multiple_runs, F.explode(lines).alias("line"))
        .select(
            *keys,
            line,
            n.alias("n"),
            word.alias("word"),
            F.xxhash64(*keys).alias("hash"),
        )
        .sortWithinPartitions("hash", *keys, *frequency_sort_order())
        .select(*keys, line)
    )


def _repartition_and_sort(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], single_file: bool
) -> DataFrame:
    if not single_file:
        partitioned = rows.repartitionByRange(*keys, *order)
    elif keys:
        partitioned = rows.repartition(get_parallelism(rows.sparkSession), *keys)
    else:
        partitioned = rows.repartition(1)
    return partitioned.sortWithinPartitions(*keys, *order)
