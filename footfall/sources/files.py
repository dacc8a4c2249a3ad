"""Helpers for small metadata files and scratch folders on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import SparkSession


class HadoopPath:
    """A file system path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def children(self) -> Iterator[str]:
        """Lazily yield the names of the folder's entries, or nothing if it does not exist."""
        if self.exists():
            entries = self._file_system.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def visible_files(self) -> Iterator[str]:
        """Recursively yield relative file paths, skipping hidden files and folders (``_`` or ``.`` prefix)."""
        if self.exists():
            entries = self._file_system.listFiles(self._path, True)
            prefix = f"{self.absolute()}/"
            while entries.hasNext():
                path = entries.next().getPath().toString().removeprefix(prefix)
                if not any(part.startswith(("_", ".")) for part in path.split("/")):
                    yield path

    def move_over(self, target: HadoopPath) -> None:
        """Move this file to ``target``, overwriting it. The move is atomic if the file system supports it."""
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            hadoop = self._jvm.org.apache.hadoop.fs
            conf = self._file_system.getConf()
            options = SparkContext._gateway.new_array(
                getattr(hadoop, "Options$Rename"), 1
            )
            options[0] = getattr(hadoop, "Options$Rename").OVERWRITE
            file_context = hadoop.FileContext.getFileContext(
                self._file_system.getUri(), conf
            )
            file_context.rename(self._path, target._path, options)

    def copy_over(self, target: HadoopPath) -> None:
        """Copy this file to ``target``, overwriting it. Intended for small files."""
        fs = self._file_system
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            fs, self._path, fs, target._path, False, fs.getConf()
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> bool:
        """Atomically create the file with the given text. Return False if it already exists."""
        if self.exists():
            return False
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.exists() and self._file_system.rename(temp_path, self._path)
        if not created and not self.exists():
            raise OSError(f"could not create {self.absolute()}")
        return created

    def rename(self, name: str) -> None:
        """Rename this path within its parent folder."""
        if not self._file_system.rename(
            self._path, self._path.getParent().suffix(f"/{name}")
        ):
            raise OSError(f"could not rename {self.absolute()} to {name}")

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
        if self.exists():
            raise FileExistsError(self.absolute())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    @contextmanager
    def as_temporary_folder(self) -> Iterator[None]:
        """Like ``make_temporary_folder``, but delete the folder as soon as the block exits."""
        self.make_temporary_folder()
        try:
            yield
        finally:
            self._file_system.delete(self._path, True)
            self._file_system.cancelDeleteOnExit(self._path)
