"""Compute sizes and SHA-256 hashes for a directory tree, regardless of file count or size.

Spark's built-in file sources are unsuitable: they list on the driver, skip names starting with
``_`` or ``.``, and load each file into memory as one value. Here executors list the tree
breadth-first and read each file in chunks. Executors need PyArrow, and the directory must be
mounted on all of them or be in a store that PyArrow can access.
"""

import hashlib
import os
import stat
import sys
from collections.abc import Callable, Iterable, Iterator
from fnmatch import fnmatchcase
from itertools import islice
from typing import Any, BinaryIO, NamedTuple, Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenantlens.operators.joins import union_all
from tenantlens.operators.ordered import with_running_total
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources.files import FileSystem
from tenantlens.sources.tables import literal_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 2**20
_MAX_TASK_BYTES = 2**30
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 2**18
_ROWS_PER_BATCH = 10_000
_ENTRIES_SCHEMA = (
    "name binary, is_folder boolean, size bigint, modified_ns bigint, path string"
)


class DirectoryEntry(NamedTuple):
    """An entry in a directory listing. Only readable files have a size and modification time."""

    name: bytes
    is_folder: bool
    size: int | None = None
    modified_ns: int | None = None


class Store(Protocol):
    """A file tree. Names are relative to its root, and are bytes as they may not be valid text."""

    def entries(self, directory: bytes) -> Iterable[DirectoryEntry]:
        """List the direct children of ``directory``, whose name is empty or ends with a slash."""

    def open(self, name: bytes) -> BinaryIO:
        """Open a file for binary reading from the beginning."""


class MountedFolder(NamedTuple):
    """A directory at the same path on every executor. Directory symlinks are not followed."""

    root: bytes

    def entries(self, directory: bytes) -> Iterator[DirectoryEntry]:
        with os.scandir(os.path.join(self.root, directory)) as listing:
            for entry in listing:
                is_folder = entry.is_dir(follow_symlinks=False)
                yield DirectoryEntry(
                    directory + entry.name, is_folder, *_get_size_and_mtime(entry)
                )

    def open(self, name: bytes) -> BinaryIO:
        return open(os.path.join(self.root, name), "rb")


class RemoteFolder(NamedTuple):
    """A directory in HDFS or an object store, exposed as the root of a PyArrow file system."""

    files: Any

    def entries(self, directory: bytes) -> Iterator[DirectoryEntry]:
        from pyarrow import fs

        for info in self.files.get_file_info(fs.FileSelector(directory.decode())):
            is_folder = info.type == fs.FileType.Directory
            yield DirectoryEntry(
                directory + info.base_name.encode(), is_folder, info.size, info.mtime_ns
            )

    def open(self, name: bytes) -> BinaryIO:
        return self.files.open_input_stream(name.decode(), compression=None)


def store_at(spark: SparkSession, directory: str) -> Store:
    """Return a ``Store`` rooted at a path or URI, resolved the same way as in Spark's readers."""
    file_system = FileSystem(spark, directory)
    if not file_system.exists(directory):
        raise FileNotFoundError(f"There is no folder {directory}.")
    scheme, _, location = file_system.qualified(directory).partition(":")
    if scheme == "file":
        return MountedFolder(os.fsencode(location))
    from pyarrow import fs

    remote_fs, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{location}"
    )
    return RemoteFolder(fs.SubTreeFileSystem(root, remote_fs))


def compute_file_fingerprints(
    spark: SparkSession, store: Store, pattern: str = "*"
) -> DataFrame:
    """Return ``path``, ``size_bytes`` and upper-case ``sha256`` for file names matching ``pattern``.

    Size and hash are null for files that cannot be fully read, such as broken symlinks or pipes.
    A directory that cannot be listed also gets such a row, with a trailing slash in its path.
    Non-UTF-8 bytes in names are backslash-escaped.
    """
    return hash_files(store, list_files(spark, store, pattern))


def hash_files(store: Store, files: DataFrame) -> DataFrame:
    """Hash files returned by ``list_files``. See ``compute_file_fingerprints`` for the output."""

    def hash_file(name: bytes, path: str, size: int | None) -> Iterator[tuple]:
        fingerprint = (None, None) if size is None else _fingerprint_file(store, name)
        yield path, *fingerprint

    repartitioned = _repartition_by_size(files.select("name", "path", "size"))
    return _flat_map_rows(
        repartitioned, hash_file, "path string, size_bytes bigint, sha256 string"
    )


def list_files(spark: SparkSession, store: Store, pattern: str = "*") -> DataFrame:
    """Recursively list files with ``name`` (bytes), ``path`` (text), ``size`` and ``modified_at``.

    No files are opened. The directories at each level are listed in parallel across all cores.
    """

    def list_children(directory: bytes) -> Iterator[DirectoryEntry]:
        try:
            for entry in store.entries(directory):
                if entry.is_folder:
                    yield entry._replace(name=entry.name + b"/")
                elif fnmatchcase(os.fsdecode(entry.name[len(directory) :]), pattern):
                    yield entry
        except OSError:
            if not directory:
                raise
            yield DirectoryEntry(directory, False)

    def scan_dir(directory: bytes) -> Iterator[tuple]:
        return (
            (*e, e.name.decode(errors="backslashreplace"))
            for e in list_children(directory)
        )

    levels = []
    dirs = literal_table(spark, [("",)], "name binary")
    while num_dirs := dirs.count():
        num_tasks = min(num_dirs, 4 * spark.sparkContext.defaultParallelism)
        levels.append(
            checkpoint_dataframe(
                _flat_map_rows(dirs.repartition(num_tasks), scan_dir, _ENTRIES_SCHEMA)
            )
        )
        dirs = levels[-1].where("is_folder").select("name")
    modified_at = expr("timestamp_micros(modified_ns div 1000) AS modified_at")
    return (
        union_all(levels)
        .where("NOT is_folder")
        .select("name", "path", "size", modified_at)
    )


def _repartition_by_size(files: DataFrame) -> DataFrame:
    """Balance partitions by bytes, largest files first since hashing a file cannot be split."""
    cost = zeroifnull("size") + FILE_OPEN_COST_BYTES
    total_bytes = files.agg(F.sum(cost)).first()[0] or 1
    task_bytes = min(
        total_bytes // files.sparkSession.sparkContext.defaultParallelism + 1,
        _MAX_TASK_BYTES,
    )
    cumulative = with_running_total(files, "reached", cost, [], [desc("size"), "name"])
    partition_id = ((col("reached") - cost) / task_bytes).cast("int")
    return cumulative.repartitionById(
        total_bytes // task_bytes + 1, partition_id
    ).select(files.columns)


def _fingerprint_file(store: Store, name: bytes) -> tuple[int, str] | tuple[None, None]:
    digest, size = hashlib.sha256(), 0
    try:
        with store.open(name) as file:
            while chunk := file.read(CHUNK_BYTES):
                digest.update(chunk)
                size += len(chunk)
    except OSError:
        return None, None
    return size, digest.hexdigest().upper()


def _get_size_and_mtime(entry: os.DirEntry) -> tuple[int, int] | tuple[None, None]:
    try:
        status = entry.stat()
    except OSError:
        return None, None
    return (
        (status.st_size, status.st_mtime_ns)
        if stat.S_ISREG(status.st_mode)
        else (None, None)
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows of ``df``, streaming the output in Arrow batches."""
    import pyarrow as pa

    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row.values() for batch in batches for row in batch.to_pylist())
        output_rows = (tuple(result) for row in input_rows for result in func(*row))
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return df.mapInArrow(process_batches, schema)
