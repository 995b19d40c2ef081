"""File utilities for any Hadoop-compatible file system (local, HDFS, S3, ...)."""

import re
import uuid

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession

# Reader and writer options that disable checksum sidecar files on local disks. Checksumming adds a
# hidden ``.crc`` file next to every report and fails on file names that contain a colon.
PLAIN_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of ``path`` for use on executors."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the URI that tasks use to access ``path`` through an Arrow file system."""
    return re.sub(r"\As3[an]:", "s3:", to_absolute_uri(spark, path))


def arrow_can_open(spark: SparkSession, path: str) -> bool:
    """Return whether Arrow has a file system for ``path``. Other paths need Spark's readers."""
    try:
        fs.FileSystem.from_uri(to_arrow_uri(spark, path))
    except (ArrowException, OSError):
        return False
    return True


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a progress record, into a string."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def publish_small_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
    folder = path.rpartition("/")[0]
    filesystem, temp_path = _resolve_hadoop_path(
        spark, f"{folder}/.draft-{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(bytearray(content.encode("utf-8")))
    finally:
        stream.close()
    _, target_path = _resolve_hadoop_path(spark, path)
    if filesystem.exists(target_path) or not filesystem.rename(temp_path, target_path):
        raise FileExistsError(
            f"{path} was already written, perhaps by a concurrent run"
        )


class OwnedFolder:
    """A folder with a unique random name, making it the only kind this package may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._filesystem, self._location = _resolve_hadoop_path(spark, self.path)

    def delete(self) -> None:
        """Delete the folder recursively."""
        self._filesystem.delete(self._location, True)

    def delete_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)
