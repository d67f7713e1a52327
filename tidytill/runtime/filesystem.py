"""File system helpers for any storage accessible to Spark."""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Write options that force the _SUCCESS marker even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class InputError(ValueError):
    """Raised when an input exists but is invalid."""


class IncompleteInputError(InputError):
    """Raised when the upstream job has not finished writing an input."""


@dataclass(frozen=True)
class Location:
    """A file or directory on a Hadoop-compatible file system."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which is consistent across nodes."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.uri.rsplit("/", 1)[0])

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def is_folder(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.isDirectory(path)

    def is_committed(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return self.is_folder() and (self / SUCCESS_MARKER).exists()

    def require(self) -> "Location":
        """Return this location, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"Input not found: {self.path}")
        return self

    def committed_children(self) -> list[str]:
        """Return the names of subdirectories that have a ``_SUCCESS`` marker."""
        filesystem, pattern = (self / "*" / SUCCESS_MARKER)._resolve()
        markers = filesystem.globStatus(pattern) or []
        return [marker.getPath().getParent().getName() for marker in markers]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        filesystem, path = self._resolve()
        return filesystem.getContentSummary(path).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes when a data file is added, removed, renamed or rewritten."""
        files = self.spark.read.load(
            self.path, format="binaryFile", recursiveFileLookup=True
        )
        digest = "bit_xor(xxhash64(path, length, modificationTime))"
        count, digest = files.selectExpr("count(*)", digest).first()
        return f"{self.uri}: {count} files with the digest {digest}"

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def read_text(self) -> str:
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, data: bytes) -> None:
        filesystem, path = self._resolve()
        stream = filesystem.create(path, True)
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()

    def claim(self) -> "OwnFolder | None":
        """Return a cleanup handle for output to be written here, or ``None`` if the path exists."""
        return None if self.exists() else OwnFolder(self)

    def make_temporary_folder(self, name: str) -> "Location":
        """Create a new subdirectory that is deleted when the application exits."""
        temp_dir = self / name
        filesystem, path = temp_dir._resolve()
        if filesystem.exists(path):
            raise FileExistsError(temp_dir.path)
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)
        return temp_dir


@dataclass(frozen=True)
class OwnFolder:
    """A directory created by the current run. Only these directories are ever deleted."""

    location: Location

    def remove(self) -> None:
        filesystem, path = self.location._resolve()
        filesystem.delete(path, True)
