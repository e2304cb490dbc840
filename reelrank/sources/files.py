"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark import SparkContext

# Randomly named folders created by this process. These are the only folders it may delete.
_owned_folders: set[str] = set()


class Folder:
    """A folder identified by a Hadoop URI or path."""

    def __init__(self, context: SparkContext, uri: str):
        self.uri = str(uri).rstrip("/")
        self._path_class = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.uri).getFileSystem(
            context._jsc.hadoopConfiguration()
        )

    @property
    def depth(self) -> int:
        """The number of components in the folder's absolute path."""
        return self._fs.makeQualified(self._path_class(self.uri)).depth()

    @property
    def mount(self) -> str | None:
        """The folder's local file system path, or None if it is only accessible through a Hadoop client."""
        uri = self._fs.makeQualified(self._path_class(self.uri)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def child(self, *parts: str) -> str:
        return "/".join((self.uri, *parts))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries matching a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        )

    def paths(self, pattern: str) -> list[str]:
        """Return the paths of direct children matching a glob, escaped because Spark readers also expand globs."""
        return [
            self.child(re.sub(r"[][{}*?]", r"\\\g<0>", name))
            for name in self.names(pattern)
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically, failing if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(
                f"{self.child(name)} was written by another job in the meantime"
            )

    def make_temporary(self, name: str) -> str:
        """Create a new subfolder that is deleted when the application exits."""
        if self.exists(name):
            raise FileExistsError(self.child(name))
        path = self._path(name)
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return self.child(name)

    def make_own(self, parent: str) -> str:
        """Create a randomly named folder under ``parent``, register it as owned, and return its name."""
        name = uuid.uuid4().hex
        self._fs.mkdirs(self._path(f"{parent}/{name}"))
        _owned_folders.add(self._qualified(f"{parent}/{name}"))
        return name

    def is_own(self, name: str) -> bool:
        """Return whether this process created the subfolder with :meth:`make_own`."""
        return self._qualified(name) in _owned_folders

    def remove_own(self, name: str) -> None:
        """Recursively delete a subfolder created by :meth:`make_own`. Any other path raises ``PermissionError``."""
        if not self.is_own(name):
            raise PermissionError(f"{self.child(name)} was not made by this run")
        if not self._fs.delete(self._path(name), True):
            raise OSError(f"{self.child(name)} could not be removed")
        _owned_folders.remove(self._qualified(name))

    def _qualified(self, name: str) -> str:
        return self._fs.makeQualified(self._path(name)).toString()

    def _path(self, name: str):
        return self._path_class(self.child(name))
