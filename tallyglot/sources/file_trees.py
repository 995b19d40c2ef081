"""Write DataFrames out as directory trees, and list and read those trees as DataFrames.

Spark's writers generate their own file names and its readers skip empty files, so the I/O runs on
the executors through Arrow file systems. Task functions are nested so that they are pickled by
value and the package does not have to be installed on the executors.
"""

import codecs
import io
import itertools
import os
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.runtime.filesystem import to_arrow_uri, make_folder
from tallyglot.runtime.session import create_local_df

# A path with an empty, "." or ".." segment could alias another path or escape the root.
_UNSAFE_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)"
_FILES_PER_BATCH = 4096
TEXT_BYTES_PER_ROW = 1 << 20
_TEXT_BYTES_PER_TASK = 16 << 20


def unpack_files(files: DataFrame, root: str) -> None:
    """Write ``file_path, modified_at, raw_bytes`` rows under ``root``, skipping null content."""
    _write_file_chunks(files.filter(F.col("raw_bytes").isNotNull()), root)


def unpack_stop_lists(entries: DataFrame, languages: Sequence[str], root: str) -> None:
    """Write ``lang, entry`` rows as one file per language in ``languages``, even if it is empty.

    Each entry takes one line, so entries that are null or contain a line break are skipped.
    """
    lines = entries.filter(
        F.col("lang").isin(list(languages)) & ~F.col("entry").rlike(r"[\r\n]")
    )
    chunks = lines.select(
        "lang", F.concat("entry", F.lit("\n")).alias("piece")
    ).unionByName(
        _create_languages_df(entries.sparkSession, languages).withColumn(
            "piece", F.lit("")
        )
    )
    files = (
        chunks.repartition("lang")
        .sortWithinPartitions("lang", "piece")
        .select(
            F.concat("lang", F.lit(".txt")).alias("file_path"),
            F.current_timestamp().alias("modified_at"),
            F.col("piece").cast("binary").alias("raw_bytes"),
        )
    )
    _write_file_chunks(files, root)


def list_language_folders(
    spark: SparkSession, root: str, languages: Sequence[str]
) -> DataFrame:
    """List language folders non-recursively as ``lang, file_name, size_bytes, modified_at``."""
    uri = to_arrow_uri(spark, root)

    def iter_file_info(filesystem, folder):
        # Arrow loads the whole listing at once, so stream local folders with os.scandir instead.
        if filesystem.type_name != "local":
            yield from filesystem.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
        elif os.path.isdir(folder):
            with os.scandir(folder) as entries:
                yield from (filesystem.get_file_info(entry.path) for entry in entries)

    def list_folders(batches):
        filesystem, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for lang in batch["lang"].to_pylist():
                files = (
                    {
                        "lang": lang,
                        "name": info.base_name,
                        "size": info.size,
                        "ns": info.mtime_ns,
                    }
                    for info in iter_file_info(filesystem, f"{base}/{lang}")
                    if info.is_file
                )
                while file_batch := list(itertools.islice(files, _FILES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(file_batch)

    folders = _create_languages_df(spark, languages).repartition(
        max(len(languages), 1), "lang"
    )
    listing = folders.mapInArrow(
        list_folders, "lang string, name string, size bigint, ns bigint"
    )
    return listing.select(
        "lang",
        F.col("name").alias("file_name"),
        F.col("size").alias("size_bytes"),
        F.timestamp_micros(F.expr("ns div 1000")).alias("modified_at"),
    )


def read_listed_files(
    files: DataFrame, root: str, split_bytes: int = 64 << 20, *, by_line: bool = False
) -> DataFrame:
    """Read only the listed files into a ``text`` column, with a chunk of complete lines per row.

    ``files`` needs ``lang, file_name, size_bytes`` and should be materialized; all columns except
    ``size_bytes`` are passed through. Large files are divided into splits of ``split_bytes``, and
    each line belongs to the split it starts in. With ``by_line``, each row is a single line with
    the line terminator and byte-order mark removed.
    """
    uri = to_arrow_uri(files.sparkSession, root)

    def read_split(filesystem, path, start):
        with io.BufferedReader(filesystem.open_input_file(path)) as stream:
            if start:
                stream.seek(start - 1)
                stream.readline()
            while (remaining_bytes := start + split_bytes - stream.tell()) > 0:
                bom = b"" if stream.tell() else codecs.BOM_UTF8
                text = (
                    stream.read(min(remaining_bytes, TEXT_BYTES_PER_ROW) - 1)
                    + stream.readline()
                )
                if not text:
                    break
                yield len(text), (
                    text.removeprefix(bom).splitlines() if by_line else [text]
                )

    def build_output_batch(batch, split_indices, texts):
        metadata = batch.drop_columns("start").take(pa.array(split_indices, pa.int32()))
        return metadata.append_column("text", pa.array(texts, pa.binary()))

    def read_partition(batches):
        filesystem, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            split_indices, texts, buffered_bytes = [], [], 0
            splits = zip(
                *(batch[name].to_pylist() for name in ("lang", "file_name", "start"))
            )
            for split_index, (lang, name, start) in enumerate(splits):
                for size, rows in read_split(
                    filesystem, f"{base}/{lang}/{name}", start
                ):
                    split_indices += [split_index] * len(rows)
                    texts += rows
                    if (buffered_bytes := buffered_bytes + size) >= TEXT_BYTES_PER_ROW:
                        yield build_output_batch(batch, split_indices, texts)
                        split_indices, texts, buffered_bytes = [], [], 0
            yield build_output_batch(batch, split_indices, texts)

    offsets = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    )
    splits = (
        files.filter("size_bytes > 0").withColumn("start", offsets).drop("size_bytes")
    )
    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, total_bytes // _TEXT_BYTES_PER_TASK)
    schema = splits.drop("start").withColumn("text", F.lit(None).cast("binary")).schema
    raw = splits.repartition(n_tasks, "lang", "file_name", "start").mapInArrow(
        read_partition, schema
    )
    return raw.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def _write_file_chunks(chunks: DataFrame, root: str) -> None:
    """Write consecutive rows with the same ``file_path`` as one file.

    Each file is written to a temporary path and then renamed, so task retries are idempotent and a
    stream watching the folder never sees a partial file. Local files keep their modification time.
    """
    make_folder(chunks.sparkSession, root)
    uri = to_arrow_uri(chunks.sparkSession, root)

    def write_partition(batches):
        filesystem, base = fs.FileSystem.from_uri(uri)
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        for path, group in itertools.groupby(rows, lambda row: row["file_path"]):
            target_path = f"{base}/{path}"
            folder = target_path.rpartition("/")[0]
            temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
            filesystem.create_dir(folder)
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                for row in group:
                    stream.write(row["raw_bytes"])
                    modified_ns = row["micros"] * 1000
            if filesystem.type_name == "local":
                os.utime(temp_path, ns=(modified_ns, modified_ns))
            filesystem.move(temp_path, target_path)
        yield from ()

    valid_df = chunks.filter(~F.col("file_path").rlike(_UNSAFE_PATH_PATTERN))
    content = valid_df.select(
        "file_path", "raw_bytes", F.unix_micros("modified_at").alias("micros")
    )
    content.mapInArrow(write_partition, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def _create_languages_df(spark: SparkSession, languages: Sequence[str]) -> DataFrame:
    return create_local_df(
        spark, "lang string", [(lang,) for lang in dict.fromkeys(languages)]
    )
