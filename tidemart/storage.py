"""Utilities for small files and directories on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, a mounted disk or any other file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves to the same location in any process."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def modified(self) -> float:
        """Return the last modification time in epoch seconds."""
        return self._files.getFileStatus(self._path).getModificationTime() / 1000

    def matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._path))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark ignores, or [] if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Atomically rename this path to ``target``, failing if the target exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_file = (
            Location(self.spark, self._path.getParent().toString())
            / f".draft-{uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
