"""File listing and other lightweight operations on Hadoop-compatible file systems.

These helpers handle only metadata and small payloads. Row data is read and written by tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def url_encode_file_name(spark: SparkSession, name: str) -> str:
    """URL-encode a file name to match its value in a scan's ``_metadata.file_name``."""
    return spark.sparkContext._jvm.java.net.URI(
        None, None, f"/{name}", None
    ).getRawPath()[1:]


def get_path_version(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """Return the total size and modification time of each file or folder matching ``path``."""
    file_system, pattern = _resolve(spark, path)
    return [
        (
            file_system.getContentSummary(status.getPath()).getLength(),
            status.getModificationTime(),
        )
        for status in file_system.globStatus(pattern) or []
    ]


def read_bytes(spark: SparkSession, location: str, offset: int, n_bytes: int) -> bytes:
    """Read a small byte range from a file, such as its magic number."""
    file_system, path = _resolve(spark, location)
    if file_system.getUri().getScheme() == "file":
        # Bypass LocalFileSystem's checksum file lookup, which fails on names containing a colon.
        file_system = file_system.getRawFileSystem()
    stream = file_system.open(path)
    try:
        stream.seek(offset)
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def remove_own_file(spark: SparkSession, location: str) -> None:
    """Delete a file that the caller has just written. Non-empty folders are never deleted."""
    file_system, path = _resolve(spark, location)
    file_system.delete(path, False)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and the fully qualified path for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


@dataclass(frozen=True)
class FileInfo:
    """File metadata. ``location`` is the full, unescaped path including the scheme."""

    name: str
    location: str
    size: int
    modified_ms: int


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._fs, self._path = _resolve(spark, path)
        self.location: str = self._path.toString()

    def exists(self) -> bool:
        return self._fs.isDirectory(self._path)

    def create(self) -> Folder:
        self._fs.mkdirs(self._path)
        return self

    def files(self) -> list[FileInfo]:
        """List files non-recursively, sorted by name. A missing folder yields an empty list."""
        if not self.exists():
            return []
        file_infos = []
        for status in self._fs.listStatus(self._path):
            if status.isFile():
                name = status.getPath().getName()
                location = f"{self.location}/{name}"
                file_infos.append(
                    FileInfo(
                        name, location, status.getLen(), status.getModificationTime()
                    )
                )
        return sorted(file_infos, key=lambda file: file.name)

    def subfolders(self) -> list[Folder]:
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._path)
        return [
            Folder(self._spark, s.getPath().toString())
            for s in statuses
            if s.isDirectory()
        ]

    def read_note(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not write {self.location}/{name}")

    def _child(self, name: str) -> JavaObject:
        return _resolve(self._spark, f"{self.location}/{name}")[1]


class ScratchFolder(Folder):
    """A new, uniquely named folder under ``parent``. The library deletes no other folders."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/methylmend-{uuid4().hex}")
        self.create()

    def discard_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
