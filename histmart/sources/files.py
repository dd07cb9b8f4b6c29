"""File operations on any Hadoop-compatible file system, through Spark's Hadoop client."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        """Return the sorted names in ``folder`` that Spark does not hide, or an empty list if it does not exist."""
        folder_path = self._path(folder)
        if not self._fs.exists(folder_path):
            return []
        names = (
            path.rpartition("/")[2] for path in self._texts(self._children(folder_path))
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def nested_names(self, folder: str) -> list[tuple[str, str]]:
        """Return the :meth:`names` in each subfolder of ``folder`` as sorted (subfolder, name) pairs."""
        paths = self._texts(self._children(self._children(self._path(folder))))
        pairs = (tuple(path.split("/")[-2:]) for path in paths)
        return sorted(
            pair
            for pair in pairs
            if not any(name.startswith(_HIDDEN_PREFIXES) for name in pair)
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist; its parent is created if needed."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a folder created by this run."""
        self._fs.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/_{uuid.uuid4().hex}-{name}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _children(self, folders: JavaObject) -> JavaObject:
        return getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(folders)
        )

    def _texts(self, paths: JavaObject) -> list[str]:
        # Joining the paths in the JVM takes one Py4J call, regardless of the listing size.
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path for path in listing.split("\n") if path]
