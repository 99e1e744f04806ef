"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

# On these object stores, uploads are atomic but renames are implemented as copies.
_OBJECT_STORE_SCHEMES = ("gs", "s3", "s3a")


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


class Folder:
    """A folder on the cluster's shared storage. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._make_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._make_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The folder's fully qualified, percent-encoded URI."""
        return (
            self._files.makeQualified(self._make_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        paths = (
            status.getPath().toString()
            for status in self._files.globStatus(self._child(pattern))
        )
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def last_path(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
        statuses = self._files.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{generate_unique_name()}")
        target_path = self._child(name)
        _write(self._files.create(temp_path, False), text)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def update_text(self, name: str, text: str) -> None:
        """Overwrite a file atomically: readers see the old or the new content, never a missing file."""
        temp_path = self._child(f"_draft-{generate_unique_name()}")
        target_path = self._child(name)
        scheme = self._files.getUri().getScheme()
        if scheme in _OBJECT_STORE_SCHEMES:
            _write(self._files.create(target_path, True), text)
        elif scheme == "file":
            # Bypass Hadoop's checksum sidecar file, which cannot be replaced atomically with the data file.
            raw_fs = self._files.getRawFileSystem()
            _write(raw_fs.create(temp_path, False), text)
            if not raw_fs.rename(temp_path, target_path):
                raise OSError(f"{self.path}/{name} could not be updated")
        else:
            _write(self._files.create(temp_path, False), text)
            hadoop = self._jvm.org.apache.hadoop.fs
            options = self._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            context.rename(temp_path, target_path, options)


def _write(stream, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()
