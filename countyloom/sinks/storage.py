"""Lightweight file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsc.hadoopConfiguration()
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._files = self._path(root).getFileSystem(self._settings)
        # Fully qualify the root so Python also resolves paths on the cluster's default file system.
        self.root = (
            self._files.makeQualified(self._path(root)).toString().removeprefix("file:")
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and folders that match a glob."""
        entries = self._files.globStatus(self._path(pattern))
        return [entry.getPath().getName() for entry in entries or ()]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, if any, without fetching the others."""
        entries = self._files.globStatus(self._path(pattern))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._path(path))) as stream:
            return stream.readAllBytes()

    def write(self, path: str, content: bytes) -> None:
        """Write a small file."""
        with closing(self._files.create(self._path(path))) as stream:
            stream.write(content)

    def move(self, path: str, target: str) -> None:
        """Rename a file, raising `FileExistsError` if `target` exists or the rename fails."""
        source_path = self._path(path)
        target_path = self._path(target)
        if self._files.exists(target_path) or not self._files.rename(
            source_path, target_path
        ):
            raise FileExistsError(target)

    def move_over(self, folder: str, target: str) -> None:
        """Move each file in `folder` to `target`, atomically overwriting any file with its name."""
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        self._files.mkdirs(self._path(target))
        for name in self.names(f"{folder}/*"):
            try:
                self.move(f"{folder}/{name}", f"{target}/{name}")
            except FileExistsError:
                context.rename(
                    self._path(folder, name), self._path(target, name), options
                )
