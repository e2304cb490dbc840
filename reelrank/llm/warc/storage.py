"""Streams to and from archive files inside a task, on any file system that PyArrow can reach."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

BUFFER_BYTES = 1 << 20


def open_file(uri: str) -> pa.NativeFile:
    """A file's bytes as they are stored, for reading from any place."""
    system, path = _resolve_filesystem(uri)
    return system.open_input_file(path)


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """A stream to a hidden draft, which takes the name ``uri`` once it is whole.

    A lost task therefore leaves nothing that a reader would take for an archive, and its retry starts afresh.
    """
    system, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    system.create_dir(folder)
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    stream = system.open_output_stream(
        draft, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except Exception:
        system.delete_file(draft)
        raise
    system.move(draft, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Hadoop spells paths without escapes, so only scheme and authority are left to PyArrow's URI parser."""
    scheme, separator, rest = uri.partition("://")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), rest if separator else uri.removeprefix("file:")
    authority, _, path = rest.partition("/")
    system, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return system, f"{root.rstrip('/')}/{path}"
