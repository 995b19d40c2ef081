"""Read and write one text file per group, when there are too many groups for the driver to manage.

Folders follow Spark's partition naming, but executors write, list and read them through Arrow file
systems. The task functions are nested so that they are pickled by value.
"""

import io
import itertools
import os
import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyglot.runtime.filesystem import PLAIN_LOCAL_FILES, to_arrow_uri
from tallyglot.runtime.session import create_local_df, get_parallelism
from tallyglot.sources.outputs import safe_overwrite_writer

# Characters that Spark percent-encodes (three bytes each) in partition folder names.
PARTITION_ESCAPE_PATTERN = r"""[\x00-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDERS_PER_BATCH = 4096
_BYTES_PER_READ = 1 << 18
_LINES_PER_BATCH = 1 << 15


def write_group_files(lines: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write each run of consecutive rows with equal ``keys`` as one file, overwriting ``path``.

    The last column holds the line. Each file is written under a temporary name and renamed when
    complete, so task retries are idempotent.
    """
    uri = to_arrow_uri(lines.sparkSession, path)

    def format_partition(key, value):
        escaped = re.sub(
            PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", value
        )
        return f"{key}={escaped or _HIVE_DEFAULT_PARTITION}"

    def iter_chunks(batch):
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(False)
            for key in keys
        ]
        starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        runs = pa.LargeListArray.from_arrays(
            np.append(starts, len(batch)), batch["_line"]
        )
        for group, text in zip(
            batch.take(starts).to_pylist(), pc.binary_join(runs, "")
        ):
            yield "/".join(
                format_partition(key, group[key]) for key in keys
            ), text.as_buffer()

    def write_batches(batches):
        filesystem, base = fs.FileSystem.from_uri(uri)
        chunks = (
            chunk for batch in batches if len(batch) for chunk in iter_chunks(batch)
        )
        for folder, group in itertools.groupby(chunks, lambda chunk: chunk[0]):
            temp_path = f"{base}/{folder}/.draft-{uuid.uuid4().hex}"
            filesystem.create_dir(f"{base}/{folder}")
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                for _, text in group:
                    stream.write(text)
            filesystem.move(temp_path, f"{base}/{folder}/part-00000.txt")
        yield from ()

    key_cols = (
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias(key) for key in keys
    )
    terminated_line = F.concat_ws("", "_line", F.lit("\n")).alias("_line")
    content = lines.toDF(*keys, "_line").select(*key_cols, terminated_line)
    # Spark's writer gets no rows. It clears old output before the tasks run, then marks success.
    writer = safe_overwrite_writer(
        content.mapInArrow(write_batches, "key string, line string"), path
    )
    writer.options(**PLAIN_LOCAL_FILES).partitionBy("key").text(path)


def read_group_files(spark: SparkSession, path: str, key_schema: str) -> DataFrame:
    """Return the keys, zero-based ``pos`` and ``line`` per line. Each group is read by one task."""
    uri = to_arrow_uri(spark, path)
    fields = StructType.fromDDL(key_schema)
    keys = fields.names

    def list_by_prefix(filesystem, folder, prefix):
        if filesystem.type_name == "local":
            names = (entry.name for entry in os.scandir(folder))
        else:
            names = (
                info.base_name
                for info in filesystem.get_file_info(fs.FileSelector(folder))
            )
        return (name for name in names if name.startswith(prefix))

    def list_subfolders(batches):
        filesystem, base = fs.FileSystem.from_uri(uri)
        for parent in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            names = list_by_prefix(
                filesystem, base + parent, f"{keys[parent.count('/')]}="
            )
            while name_batch := list(itertools.islice(names, _FOLDERS_PER_BATCH)):
                yield pa.record_batch(
                    {"folder": [f"{parent}/{name}" for name in name_batch]}
                )

    def iter_line_chunks(filesystem, folder):
        for name in sorted(
            list_by_prefix(filesystem, folder, "part-"), key=lambda n: (len(n), n)
        ):
            with io.BufferedReader(
                filesystem.open_input_file(f"{folder}/{name}")
            ) as stream:
                while text := stream.read(_BYTES_PER_READ) + stream.readline():
                    yield text.splitlines()

    def read_groups(batches):
        filesystem, base = fs.FileSystem.from_uri(uri)
        rows, num_buffered = [], 0
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            values = (segment.partition("=")[2] for segment in folder.split("/")[1:])
            group = {
                k: "" if v == _HIVE_DEFAULT_PARTITION else unquote(v)
                for k, v in zip(keys, values)
            }
            line_offset = 0
            for lines in iter_line_chunks(filesystem, base + folder):
                rows.append({**group, "_first": line_offset, "_lines": lines})
                line_offset += len(lines)
                if (num_buffered := num_buffered + len(lines)) >= _LINES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, num_buffered = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    folders = create_local_df(spark, "folder string", [("",)])
    for _ in keys:
        folders = folders.mapInArrow(list_subfolders, "folder string")
        folders = folders.repartition(get_parallelism(spark), "folder")
    schema = ", ".join(
        [*(f"{key} string" for key in keys), "_first long, _lines array<binary>"]
    )
    key_casts = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in fields
    }
    chunks = folders.mapInArrow(read_groups, schema).withColumns(key_casts)
    return chunks.select(
        *keys, "_first", F.posexplode("_lines").alias("_at", "_line")
    ).select(
        *keys,
        F.expr("_first + _at AS pos"),
        F.col("_line").cast("string").alias("line"),
    )
