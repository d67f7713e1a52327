"""Binary files that tasks write to shared storage and read back by byte range.

Each task attempt writes to a unique temporary file, which is renamed only once it is complete.
Readers locate files through an index committed by Spark, so orphaned files from a lost executor
are never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tidytill.runtime.filesystem import Location


class CorruptFileError(ValueError):
    """Raised when stored data is truncated or fails an integrity check."""


def resolve_new_output_dir(spark: SparkSession, path: str) -> str:
    """Return the URI of an output directory, raising ``FileExistsError`` if it already exists."""
    location = Location(spark, path)
    if location.exists():
        raise FileExistsError(f"Output exists already: {path}")
    return location.uri


@contextmanager
def task_file(
    folder: str, suffix: str, number: int = 0
) -> Iterator[tuple[str, BinaryIO]]:
    """Yield a new file's name and output stream. Names sort by partition id and ``number``."""
    filesystem, path = _resolve(folder)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:16]
    name = f"part-{partition_id:08d}-{number:05d}-{attempt_id}{suffix}"
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/.{name}", compression=None) as stream:
        yield name, stream
    filesystem.move(f"{path}/.{name}", f"{path}/{name}")


class RangeReader(AbstractContextManager):
    """Reads byte ranges from files in a directory, keeping the most recently used file open."""

    def __init__(self, folder: str):
        self._filesystem, self._path = _resolve(folder)
        self._name = self._file = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self.__exit__()
            self._name, self._file = name, self._filesystem.open_input_file(
                f"{self._path}/{name}"
            )
        data = self._file.read_at(length, offset)
        if len(data) != length:
            raise CorruptFileError(f"{name} ends before byte {offset + length}")
        return data

    def __exit__(self, *_) -> None:
        if self._file is not None:
            self._file.close()


def _resolve(folder: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))
