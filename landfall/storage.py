"""Manage directories and small metadata files on any file system Spark supports. Not used for row data."""

import json
import re
import uuid
from bisect import bisect_left
from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession

from landfall.errors import StorageError

# Directories owned by this process (allocated by new_folder). Only these may be deleted.
_own_folders: set[str] = set()
_CACHED_RECORDS = 256


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", path)


class Location:
    """A fully qualified path, accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_hadoop_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, child: str) -> "Location":
        return self._on_same_file_system(f"{self.path.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def _hadoop_path(self):
        return self._to_hadoop_path(self.path)

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._hadoop_path).isDirectory()

    def total_bytes(self) -> int:
        """Return the total size in bytes of the files at or under this path."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        shorter, longer = sorted(
            (f"{location.path.rstrip('/')}/" for location in (self, other)), key=len
        )
        return longer.startswith(shorter)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        prefix = f"{self.path.rstrip('/')}/"
        return sorted(
            status.getPath().toString().removeprefix(prefix)
            for status in self._matches(pattern)
        )

    def last(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None. Only that name is fetched from the JVM."""
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def open(self) -> closing:
        """Open the file as a Java input stream, for use in a ``with`` block."""
        return closing(self._fs.open(self._hadoop_path))

    def read_text(self) -> str:
        with self.open() as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, content: bytes) -> None:
        with closing(self._fs.create(self._hadoop_path)) as stream:
            stream.write(content)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def create_text(self, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_file = self._on_same_file_system(
            f"{self.path.removesuffix(self.name)}.draft-{uuid.uuid4().hex}"
        )
        temp_file.write_text(text)
        if self.exists() or not self._fs.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise StorageError(
                f"{self.path} was written by another job; a table takes one writer at a time"
            )

    def new_folder(self, prefix: str) -> "Location":
        """Allocate a subdirectory path that is unique across runs and attempts and is owned by this process."""
        folder = self / f"{prefix}-{uuid.uuid4().hex[:16]}"
        _own_folders.add(folder.path)
        return folder

    def move_own(self, target: "Location", *child_names: str) -> None:
        """Move a directory owned by this process to ``target``, which must not exist.

        Ownership carries over to the new path, including for the owned subdirectories listed in ``child_names``.
        """
        self._require_own()
        self._fs.mkdirs(target._hadoop_path.getParent())
        moved = not target.exists() and self._fs.rename(
            self._hadoop_path, target._hadoop_path
        )
        # If another job created the target after the check, the rename has nested this directory inside it.
        if not moved or (target / self.name).exists():
            raise StorageError(
                f"{target.path} was written by another job; a table takes one writer at a time"
            )
        for old, new in [
            (self, target),
            *((self / name, target / name) for name in child_names),
        ]:
            if old.was_made_here():
                _own_folders.remove(old.path)
                _own_folders.add(new.path)

    def was_made_here(self) -> bool:
        """Return whether this process allocated this exact directory with ``new_folder``."""
        return self.path in _own_folders

    def is_own(self) -> bool:
        """Return whether this path is at or under a directory this process allocated with ``new_folder``."""
        segments = self.path.split("/")
        if ".." in segments:
            return False
        return any(
            "/".join(segments[:depth]) in _own_folders
            for depth in range(len(segments), 0, -1)
        )

    def remove_own(self) -> None:
        """Recursively delete a directory owned by this process. Raise ``StorageError`` for any other path."""
        self._require_own()
        self._fs.delete(self._hadoop_path, True)
        _own_folders.discard(self.path)

    def remove_own_at_exit(self) -> None:
        """Mark a directory owned by this process for deletion when the application exits."""
        self._require_own()
        self._fs.deleteOnExit(self._hadoop_path)

    def _matches(self, pattern: str):
        """Return the file statuses matching ``pattern``. Hadoop sorts them by path."""
        return (
            self._fs.globStatus(
                self._to_hadoop_path(f"{escape_glob(self.path.rstrip('/'))}/{pattern}")
            )
            or ()
        )

    def _require_own(self) -> None:
        if not self.is_own():
            raise StorageError(
                f"refusing to remove {self.path}, which this process did not make"
            )

    def _on_same_file_system(self, path: str) -> "Location":
        location = copy(self)
        location.path = path
        return location


class AppendOnlyLog:
    """An append-only log of small, immutable JSON records, stored as one file each and numbered from 0."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._records: dict[int, dict] = {}
        self._known = 0

    def __len__(self) -> int:
        """Count records by exponential search, since listing the log of a long-running stream would be slow."""
        stride = 1
        while self._file(self._known + stride - 1).exists():
            self._known += stride
            stride *= 2
        search_range = range(self._known, self._known + stride - 1)
        self._known += bisect_left(
            search_range, True, key=lambda number: not self._file(number).exists()
        )
        return self._known

    def get(self, number: int) -> dict:
        if number not in self._records:
            self._cache(number, json.loads(self._file(number).read_text()))
        return self._records[number]

    def add(self, number: int, record: dict) -> None:
        """Write a record. Raise ``StorageError`` if one with this number already exists."""
        self._file(number).create_text(json.dumps(record))
        self._cache(number, record)

    def _cache(self, number: int, record: dict) -> None:
        if len(self._records) >= _CACHED_RECORDS:
            del self._records[next(iter(self._records))]
        self._records[number] = record

    def _file(self, number: int) -> Location:
        return self.folder / f"{number:08d}.json"
