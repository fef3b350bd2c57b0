"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system. ``path / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding the hidden entries that Spark ignores."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._location)
        )
        # Fetch the listing as a single "{parent/a,parent/b}" string to avoid a Py4J round trip per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        names = (
            f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:]
            if len(paths)
            else []
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._file_system.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def starts_with(self, prefix: bytes) -> bool:
        """Return whether the file's content starts with ``prefix``."""
        with closing(self._file_system.open(self._location)) as stream:
            return bytes(stream.readNBytes(len(prefix))) == prefix

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = Folder(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        with closing(self._file_system.create(temp_path._location, False)) as stream:
            stream.write(bytearray(content))
        temp_path.move_to(self)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def move_to(self, target: Folder) -> None:
        """Rename this path so that its contents appear at ``target`` atomically."""
        self._file_system.mkdirs(target._location.getParent())
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedDirectory(Folder):
    """A directory written by this process. Only managed directories support deletion."""

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
