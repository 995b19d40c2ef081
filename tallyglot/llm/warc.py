"""Read and write WARC files (ISO 28500).

Tasks stream files through Arrow file systems, and the reader tolerates corrupt data. A ``.warc.gz``
file stores each record as a separate gzip member, so it is split into byte ranges and read in
parallel. A plain ``.warc`` file is not splittable and is read by a single task, because a reader
starting mid-file cannot distinguish a real record from one embedded in another record's content.
"""

import gzip
import hashlib
import io
import itertools
import math
import re
import uuid
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyglot.llm.columns import sanitize_text
from tallyglot.runtime.filesystem import (
    to_arrow_uri,
    list_names,
    escape_glob,
    make_folder,
)
from tallyglot.runtime.session import get_parallelism

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "url": pa.string(),
        "content": pa.binary(),
    }
)
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 8192
_HEADER_BYTES = 65536
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> None:
    """Write each ``url, html`` row as a resource record to a new or empty ``output_dir``.

    Null HTML is written as empty content, and a null URL as ``about:blank``. Each file is written
    to a temporary path and renamed once complete, so task retries are safe.
    """
    spark = pages.sparkSession
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    make_folder(spark, output_dir)
    uri = to_arrow_uri(spark, output_dir)
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(*batch.columns))
        for file_index, first_row in enumerate(rows):
            filename = (
                f"part-{TaskContext.get().partitionId():05}-{file_index:05}.warc.gz"
            )
            temp_path = f"{base_path}/.draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
                for url, html in itertools.chain([first_row], rows):
                    record_id = uuid.uuid5(
                        uuid.NAMESPACE_URL, f"{date}/{filename}/{stream.tell()}"
                    )
                    stream.write(
                        _build_gzip_member(record_id, date, url.as_py(), html.as_py())
                    )
                    if stream.tell() >= file_bytes:
                        break
            filesystem.move(temp_path, f"{base_path}/{filename}")
            yield pa.record_batch({"file": [filename]})

    sanitized = pages.select(sanitize_text("url"), sanitize_text("html").cast("binary"))
    sanitized.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()


def read_warc(
    spark: SparkSession,
    input_dir: str,
    with_content: bool = True,
    split_bytes: int = 128 << 20,
) -> DataFrame:
    """Read ``*.warc.gz`` and ``*.warc`` files in ``input_dir``, one ``RECORD_SCHEMA`` row per record.

    ``offset``, ``length`` and ``sha256`` describe the bytes as stored. Each corrupt byte range
    produces one row with ``readable`` set to false, so a file's rows cover all of its bytes. An
    empty file produces no rows.
    """
    uri = to_arrow_uri(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for split in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{base_path}/{split['file']}") as raw_file:
                reader_cls = (
                    _GzipWarcReader
                    if split["file"].endswith(".gz")
                    else _PlainWarcReader
                )
                reader = reader_cls(
                    io.BufferedReader(raw_file, 1 << 20), raw_file.size(), with_content
                )
                records = reader.records(
                    split["start"], split["start"] + split["width"]
                )
                for _, rows in itertools.groupby(
                    records, lambda r: r["offset"] // _BATCH_BYTES
                ):
                    output_rows = [{"file": split["file"], **row} for row in rows]
                    yield pa.RecordBatch.from_pylist(output_rows, RECORD_SCHEMA)

    files = spark.read.load(
        escape_glob(input_dir), "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    split_size = F.when(F.col("path").endswith(".gz"), split_bytes).otherwise(
        F.col("length")
    )
    splits = files.where(F.col("length") > 0).select(
        F.substring_index("path", "/", -1).alias("file"),
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, split_size)).alias("start"),
        split_size.alias("width"),
    )
    return splits.repartition(get_parallelism(spark)).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _build_gzip_member(
    record_id: uuid.UUID, date: str, url: str, content: bytes
) -> bytes:
    target_uri = (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url) or "about:blank"
    )
    header = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{record_id.urn}>\r\n"
        f"WARC-Date: {date}\r\nWARC-Target-URI: {target_uri}\r\n"
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(content)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + content + _BLANK_LINE, 4, mtime=0)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _build_valid_record(
    extent: dict, fields: dict[str, str], content: bytes | None
) -> dict:
    identifiers = {
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
    }
    return {**extent, **identifiers, "readable": True, "content": content}


class _WarcReader(ABC):
    """Base reader for an open WARC file whose records start with the magic bytes in ``marker``."""

    marker: bytes

    def __init__(self, stream: io.BufferedReader, size: int, with_content: bool):
        self._stream = stream
        self._size = size
        self._with_content = with_content

    def records(self, start: int, end: int) -> Iterator[dict]:
        """Yield each record that starts in ``[start, end)`` and any corrupt range that follows it."""
        record = self._next_record(start, end if start else self._size)
        position = start and (record["offset"] if record else self._size)
        while position < self._size:
            next_offset = record["offset"] if record else self._size
            if position < next_offset:
                yield {**self._extent(position, next_offset), "readable": False}
            if not record or next_offset >= end:
                return
            yield record
            position = next_offset + record["length"]
            record = self._record_at(position) or self._next_record(
                position, self._size
            )

    def _next_record(self, offset: int, end: int) -> dict | None:
        for start in range(offset, end, _CHUNK_BYTES):
            self._stream.seek(start)
            chunk = self._stream.read(
                min(_CHUNK_BYTES, end - start) + len(self.marker) - 1
            )
            for match in re.finditer(self.marker, chunk):
                if record := self._record_at(start + match.start()):
                    return record
        return None

    def _extent(self, start: int, end: int) -> dict:
        self._stream.seek(start)
        digest = hashlib.sha256()
        for offset in range(start, end, _CHUNK_BYTES):
            digest.update(self._stream.read(min(_CHUNK_BYTES, end - offset)))
        return {"offset": start, "length": end - start, "sha256": digest.digest()}

    @abstractmethod
    def _record_at(self, offset: int) -> dict | None:
        """Return the valid record that starts at ``offset``, or ``None`` if there is none."""


class _GzipWarcReader(_WarcReader):
    """Reader for ``.warc.gz`` files. A valid record decompresses and passes its gzip checksum."""

    marker = b"\x1f\x8b\x08"

    def _record_at(self, offset: int) -> dict | None:
        self._stream.seek(offset)
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        digest = hashlib.sha256()
        buffer = bytearray()
        buffer_limit = math.inf if self._with_content else _HEADER_BYTES
        length = 0
        while not decompressor.eof:
            if not (chunk := self._stream.read(_CHUNK_BYTES)):
                return None
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                return None
            bytes_consumed = len(chunk) - len(decompressor.unused_data)
            digest.update(chunk[:bytes_consumed])
            length += bytes_consumed
            if len(buffer) < buffer_limit:
                buffer += decompressed
        if not buffer.startswith(b"WARC/"):
            return None
        header, _, block = bytes(buffer).partition(_BLANK_LINE)
        content = block.removesuffix(_BLANK_LINE) if self._with_content else None
        extent = {"offset": offset, "length": length, "sha256": digest.digest()}
        return _build_valid_record(extent, _parse_header_fields(header), content)


class _PlainWarcReader(_WarcReader):
    """Reader for ``.warc`` files. With no checksum, records are validated by ``Content-Length``."""

    marker = b"WARC/"

    def _record_at(self, offset: int) -> dict | None:
        self._stream.seek(offset)
        header = self._stream.readline(len(b"WARC/0.18\r\n"))
        if not re.fullmatch(rb"WARC/\d\.\d+\r\n", header):
            return None
        while not header.endswith(_BLANK_LINE):
            if not (line := self._stream.readline(_HEADER_BYTES - len(header))):
                return None
            header += line
        fields = _parse_header_fields(header)
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            return None
        start = offset + len(header)
        length = int(fields["content-length"])
        self._stream.seek(min(start + length, self._size))
        if self._stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        self._stream.seek(start)
        content = self._stream.read(length) if self._with_content else None
        return _build_valid_record(
            self._extent(offset, start + length + len(_BLANK_LINE)), fields, content
        )
