"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Storage:
    """Hadoop FileSystem wrapper that uses the session's credentials. ``root`` is the base directory's full URI."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._files.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``directory``."""
        statuses = self._files.globStatus(self._path(f"{directory}/{pattern}")) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise ``OSError`` if the target exists or the rename fails."""
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(
                f"Could not rename {source} to {target}; is another job writing there?"
            )

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
