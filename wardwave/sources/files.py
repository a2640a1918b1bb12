"""Directory operations on the file system Spark is configured for. This module does not read or write table data."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from functools import cache
from types import SimpleNamespace
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_task_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for use in tasks, which have no JVM access."""
    scheme, rest = location.split(":", 1)
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def new_token() -> str:
    """Generate a token that is unique across runs and attempts."""
    return uuid.uuid4().hex[:16]


def map_concurrently[Item, Result](
    operation: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an I/O-bound file operation to each item using a thread pool.

    Waits for every operation to succeed or fail before returning or raising.
    """
    futures = [_get_thread_pool().submit(operation, item) for item in items]
    wait(futures)
    return [future.result() for future in futures]


@cache
def _get_thread_pool() -> ThreadPoolExecutor:
    return ThreadPoolExecutor(max_workers=16, thread_name_prefix="wardwave-files")


@cache
def _java_classes(context: SparkContext) -> SimpleNamespace:
    hadoop = context._jvm.org.apache.hadoop.fs
    commons = context._jvm.org.apache.commons.lang3
    return SimpleNamespace(
        Path=hadoop.Path, FileUtil=hadoop.FileUtil, ArrayUtils=commons.ArrayUtils
    )


class Folder:
    """A path that Spark reads or writes, with wrappers for the Hadoop FileSystem operations the jobs need."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._java = _java_classes(spark.sparkContext)
        self._fs = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or its entry ``name``, exists."""
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List the sorted entries of the directory or its subdirectory ``name``; empty if it does not exist."""
        if not self.exists(name):
            return []
        parent = self._fs.makeQualified(self._at(name))
        return self._below(parent, self._fs.listStatus(parent))

    def matching(self, pattern: str) -> list[str]:
        """List the sorted entries matching a wildcard glob pattern, which may span subdirectories."""
        parent = self._fs.makeQualified(self._at(""))
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return self._below(
            parent, self._fs.globStatus(self._java.Path(f"{escaped_path}/{pattern}"))
        )

    def is_file(self) -> bool:
        """Return whether the path points to a single file."""
        return self._fs.isFile(self._at(""))

    def changed_at(self, name: str) -> int:
        """Return the modification time of the entry ``name``, in milliseconds."""
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def holds_no_data(self) -> bool:
        """Return whether the directory is missing or contains only hidden entries, which Spark readers skip."""
        return not self.is_file() and all(
            name.startswith(("_", ".")) for name in self.names()
        )

    def make(self, name: str = "") -> None:
        """Create the directory, or its subdirectory ``name``, including any missing parents."""
        self._fs.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a fully written file or directory to its final name, so that it becomes visible atomically."""
        self._fs.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"cannot move {self / name} to {self / new_name}")

    def move_all(self, moves: Sequence[tuple[str, str]]) -> None:
        """Move files concurrently, with one rename call each. The destinations must not exist."""

        def rename(move: tuple[str, str]) -> None:
            if not self._fs.rename(*map(self._at, move)):
                raise OSError(f"cannot move {self / move[0]} to {self / move[1]}")

        map_concurrently(
            self.make, {new_name.rpartition("/")[0] for _, new_name in moves}
        )
        map_concurrently(rename, moves)

    def read_note(self, name: str) -> Any:
        """Read the small JSON metadata file ``name``, or return None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, value: Any) -> None:
        """Atomically create the small JSON metadata file ``name``."""
        temp_name = f"_draft-{new_token()}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def remember(self, name: str, compute: Callable[[], Any]) -> Any:
        """Read the metadata file ``name``, computing and writing its value on first use. None is not persisted."""
        value = self.read_note(name)
        if value is None and (value := compute()) is not None:
            self.write_note(name, value)
        return value

    def _at(self, name: str):
        return self._java.Path(self / name)

    def _below(self, parent, statuses) -> list[str]:
        # Fetch the listing from the JVM as one string to avoid three Py4J calls per entry.
        listing = self._java.ArrayUtils.toString(
            self._java.FileUtil.stat2Paths(statuses)
        )
        return sorted(
            f",{listing[1:-1]}".split(f",{parent.toString().rstrip('/')}/")[1:]
        )


@dataclass
class Run:
    """Tracks what this process owns: its claimed paths and all entries whose names start with its token."""

    token: str = field(default_factory=new_token)
    claimed: set[str] = field(default_factory=set)


THIS_RUN = Run()


class OwnedEntries:
    """The directory entries created by this process, which are the only ones it may delete.

    The library never deletes user input or the output of another run.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._root = folder.qualified()

    def __contains__(self, name: str) -> bool:
        return (
            name.rpartition("/")[2].startswith(THIS_RUN.token)
            or f"{self._root}/{name}" in THIS_RUN.claimed
        )

    def new_name(self, subfolder: str) -> str:
        """Generate a unique name in ``subfolder``, prefixed with the run token so that it need not be tracked."""
        return f"{subfolder}/{THIS_RUN.token}-{new_token()}"

    def claim(self, name: str) -> str:
        """Register ownership of an entry that is about to be created. Existing entries are not claimed."""
        if name not in self and not self._folder.exists(name):
            THIS_RUN.claimed.add(f"{self._root}/{name}")
        return name

    def discard(self, name: str) -> None:
        """Recursively delete the entry if this run owns it; otherwise do nothing."""
        if name in self:
            self._delete(name, recursive=True)

    def discard_if_empty(self, name: str) -> None:
        """Delete the directory if this run owns it and it is empty."""
        if name in self and not self._folder.names(name):
            self._delete(name, recursive=False)

    def _delete(self, name: str, recursive: bool) -> None:
        self._folder._fs.delete(self._folder._at(name), recursive)
        THIS_RUN.claimed.discard(f"{self._root}/{name}")
