"""Executor-side file I/O on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs

_BUFFER_BYTES = 1 << 20


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


@contextmanager
def open_atomic_writer(location: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file and rename on success, so failed or retried tasks are safe.

    The job must create the parent folder first. A task that cannot see it is not on shared
    storage, and fails instead of writing to its local disk.
    """
    file_system, path = resolve_location(location)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    writer = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with writer:
            yield writer
    except Exception:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)
