"""Basic operations on any file system that Spark supports. None of them delete data."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system, with support for listing, renaming and marker files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which identifies the same folder across machines and file system clients."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def hidden_sibling(self, purpose: str) -> "Folder":
        """Return a unique hidden sibling path that Spark readers and shell globs ignore."""
        qualified = self._fs.makeQualified(self._root)
        return Folder(
            self.spark,
            f"{qualified.getParent().toString()}/.{qualified.getName()}.{purpose}-{uuid.uuid4().hex[:12]}",
        )

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def create(self) -> "Folder":
        self._fs.mkdirs(self._root)
        return self

    def move_to(self, path: str) -> None:
        """Rename the folder to an unused path on the same file system."""
        target = self._hadoop_path(path)
        if self._fs.exists(target) or not self._fs.rename(self._root, target):
            raise OSError(f"could not move {self.path} to {path}")

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._root)]

    def numbered(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of all entries named `<prefix><n>`, in ascending order."""
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def write_note(self, name: str, text: str = "") -> None:
        """Atomically create a small marker file, unless it already exists."""
        marker = Folder(self.spark, self.child(name))
        if marker.exists():
            return
        staging = marker.hidden_sibling("draft") if text else marker
        stream = self._fs.create(staging._root)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if text:
            staging.move_to(marker.path)

    def read_note(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
