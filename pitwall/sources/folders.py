"""File and directory utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing
from fnmatch import fnmatchcase
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from pitwall.session import temporary_defaults

LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

ENTRIES_AT_ONCE = 10_000

# Above this many existence checks in one directory, listing the directory is cheaper.
MAX_PROBES = 64

# Matches Hadoop's FileStatus string from the file name on. Names cannot contain a slash, so none can spoof another entry.
DESCRIBED_ENTRY = r"([^/]*); isDirectory=(true|false)(?:; length=(\d+); [^/]*?)?; modification_time=(-?\d+)"


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute local path for ``path``, or None if it is not on the local file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def existing(spark: SparkSession, folder: str, names: list[str]) -> list[str]:
    """Return the paths of the ``names`` that exist under ``folder``. A directory is listed only to check many names."""
    fs, _ = _get_filesystem_and_path(spark, folder)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    children_by_parent = defaultdict(list)
    existing_paths = []
    for name in names:
        parent, _, child = f"{folder}/{name}".rpartition("/")
        children_by_parent[parent].append(child)
    for parent, children in children_by_parent.items():
        if len(children) <= MAX_PROBES:
            existing_paths += [
                path
                for child in children
                if fs.exists(path_cls(path := f"{parent}/{child}"))
            ]
        elif fs.exists(parent_path := fs.makeQualified(path_cls(parent))):
            listed_names = {
                entry.path.rpartition("/")[2]
                for entry in list_folder(spark, fs, parent_path.toString())
            }
            existing_paths += [
                f"{parent}/{child}" for child in children if child in listed_names
            ]
    return existing_paths


def list_matching_names(spark: SparkSession, glob: str) -> list[str]:
    """Return the base name of each path that matches ``glob``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, glob)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def glob_exists(spark: SparkSession, glob: str) -> bool:
    """Return whether any path matches ``glob``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, glob)
    return bool(fs.globStatus(hadoop_path))


class TreeSize(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


def get_tree_size(spark: SparkSession, glob: str) -> TreeSize:
    """Sum the file system's content summaries for the paths matching ``glob``, including hidden and empty files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, glob)
    summaries = [
        fs.getContentSummary(root.getPath())
        for root in fs.globStatus(hadoop_path) or []
    ]
    return TreeSize(
        sum(summary.getFileCount() for summary in summaries),
        sum(summary.getLength() for summary in summaries),
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism. By default, Spark lists many paths with one task per path."""
    return temporary_defaults(
        spark, {LISTING_PARALLELISM_CONF: str(spark.sparkContext.defaultParallelism)}
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the full contents of a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


class ListedFile(NamedTuple):
    """File metadata from a directory listing."""

    path: str
    length: int
    modified_ms: int
    in_hidden_folder: bool

    @property
    def is_readable(self) -> bool:
        """Whether Spark's file sources return a row for this file when given its path explicitly."""
        return self.length > 0 and not _is_hidden(self.path)

    @property
    def is_overlooked(self) -> bool:
        """Whether Spark's file sources skip this file during recursive file discovery."""
        return self.in_hidden_folder or not self.is_readable


def _is_hidden(path: str) -> bool:
    name = path.rpartition("/")[2]
    return (
        name.startswith(".")
        or name.startswith("_")
        and "=" not in name
        or name.endswith("._COPYING_")
    )


class _FolderEntry(NamedTuple):
    path: str
    is_folder: bool
    length: int
    modified_ms: int


def _entry(status: JavaObject) -> _FolderEntry:
    return _FolderEntry(
        status.getPath().toString(),
        status.isDirectory(),
        status.getLen(),
        status.getModificationTime(),
    )


def list_folder(
    spark: SparkSession, files: JavaObject, folder: str
) -> Iterator[_FolderEntry]:
    """Yield the entries of one directory on the Hadoop file system ``files``.

    Reading an entry takes five Py4J calls, so thousands are fetched as a single string and parsed. Falls back to
    per-entry calls if the file system uses a different string format.
    """
    java = spark._jvm.java
    prefix = f"{folder.rstrip('/')}/"
    statuses = files.listStatus(spark._jvm.org.apache.hadoop.fs.Path(folder))
    for start in range(0, len(statuses), ENTRIES_AT_ONCE):
        chunk = spark.sparkContext._gateway.new_array(
            java.lang.Object, min(ENTRIES_AT_ONCE, len(statuses) - start)
        )
        java.lang.System.arraycopy(statuses, start, chunk, 0, len(chunk))
        matches = re.findall(
            re.escape(f"{{path={prefix}") + DESCRIBED_ENTRY,
            java.util.Arrays.toString(chunk),
        )
        parsed_entries = (
            _FolderEntry(prefix + name, is_dir == "true", int(size or 0), int(mtime))
            for name, is_dir, size, mtime in matches
        )
        yield from parsed_entries if len(matches) == len(chunk) else map(_entry, chunk)


def list_files(spark: SparkSession, glob: str, pattern: str) -> Iterator[ListedFile]:
    """Yield files under ``glob`` whose names match ``pattern``, even if hidden or empty. Lists each directory once."""
    fs, hadoop_path = _get_filesystem_and_path(spark, glob)

    def walk(entry: _FolderEntry, in_hidden_folder: bool) -> Iterator[ListedFile]:
        if entry.is_folder:
            for child in list_folder(spark, fs, entry.path):
                yield from walk(
                    child,
                    in_hidden_folder or child.is_folder and _is_hidden(child.path),
                )
        elif fnmatchcase(entry.path.rpartition("/")[2], pattern):
            yield ListedFile(
                entry.path, entry.length, entry.modified_ms, in_hidden_folder
            )

    for root in fs.globStatus(hadoop_path) or []:
        yield from walk(_entry(root), False)
