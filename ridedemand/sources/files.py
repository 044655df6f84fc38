"""Shared storage operations that DataFrame readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_URI_RE = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3"}


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and host Spark would use, so tasks can resolve it too."""
    filesystem, hadoop_path = _hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob ``pattern``."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    filesystem, hadoop_path = _hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, source_path = _hadoop_path(spark, source)
    if not filesystem.rename(source_path, _hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


class SharedFile:
    """File access for Python tasks, which cannot use Hadoop. Takes a :func:`qualify_path` URI."""

    def __init__(self, qualified_path: str) -> None:
        scheme, host, path = _URI_RE.fullmatch(qualified_path).groups(default="")
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
        self._filesystem, self._path = arrow_fs.FileSystem.from_uri(uri)

    def exists(self) -> bool:
        return self._filesystem.get_file_info(self._path).is_file

    def files_below(self) -> Iterator[tuple[str, arrow_fs.FileInfo]]:
        """Recursively yield the relative path and file info of each file under this directory."""
        for file_info in self._filesystem.get_file_info(
            arrow_fs.FileSelector(self._path, True, True)
        ):
            if file_info.is_file:
                yield file_info.path.removeprefix(self._path).lstrip("/"), file_info

    def open(self) -> NativeFile:
        """Open the file as raw bytes, without inferring compression from its extension."""
        return self._filesystem.open_input_stream(self._path, compression=None)

    def write(self, chunks: Iterable[bytes]) -> None:
        """Write ``chunks`` atomically via a hidden temporary file that is renamed on success."""
        parent_dir = self._path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        self._filesystem.create_dir(parent_dir)
        stream = self._filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                for chunk in chunks:
                    stream.write(chunk)
        except BaseException:
            self._filesystem.delete_file(temp_path)
            raise
        self._filesystem.move(temp_path, self._path)


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
