"""Parquet tables that jobs update incrementally, such as archives and histories.

Spark's built-in append and overwrite can leave partial writes when a job is interrupted, and these
tables cannot be recomputed. Each write therefore goes to a new folder and only becomes visible
once a small commit file lists it::

    _data/write=000002-5f0c9a1e/call_date=2026-03-01/part-*.parquet
    _commits/0000000002.json

Files are never modified or deleted. A table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenantlens.session import configure_session
from tenantlens.sources.files import FileSystem
from tenantlens.sources.layout import FLAT, Layout
from tenantlens.sources.tables import empty_table

Partitions = Iterable[object] | None


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict[str, Any] | None = None
    partition_by: list[str] = field(default_factory=list)
    folders: dict[str, int] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    row_count: int | None = None


class StoredTable:
    """A Parquet table with atomic commits.

    A partition is named by its value, or its values joined by hyphens; ``None`` means all of them.
    Keyword arguments to a write are stored as ``progress`` in the same commit as the data, so a
    restarted job knows exactly where to resume. A writer that knows the table's resulting row
    count can pass it as ``row_count`` to avoid a later scan.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = FLAT):
        self.spark = configure_session(spark)
        self.path = path
        self.layout = layout
        self._files = FileSystem(spark, path)
        self._head = _Commit()
        if latest := self._latest_version():
            self._head = _Commit(
                **json.loads(self._files.read_text(self._commit_path(latest)))
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._head.version

    @property
    def exists(self) -> bool:
        """Whether any write has been committed, even an empty one."""
        return self._head.schema is not None

    @property
    def schema(self) -> StructType:
        """The schema set by the first write or the latest ``convert``."""
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return StructType.fromJson(self._head.schema)

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata that writers stored with their commits."""
        return self._head.progress

    def count(self) -> int:
        """Return the row count, or 0 before the first write."""
        if self._head.row_count is not None:
            return self._head.row_count
        return self.read().count() if self.exists else 0

    def folders(
        self, partitions: Partitions = None, after_version: int = 0
    ) -> list[str]:
        """List the folders under ``_data`` with rows written after ``after_version``."""
        selected = (
            None if partitions is None else {str(partition) for partition in partitions}
        )
        return [
            folder
            for folder, version in self._head.folders.items()
            if version > after_version
            and (selected is None or _parse_partition_name(folder) in selected)
        ]

    def partitions(self, after_version: int = 0) -> list[str]:
        """List the partitions with rows written after ``after_version``."""
        return sorted(
            {
                _parse_partition_name(folder)
                for folder in self.folders(None, after_version)
            }
        )

    def read(self, partitions: Partitions = None, after_version: int = 0) -> DataFrame:
        """Read the current snapshot; later commits do not affect the result."""
        schema = self.schema
        paths = [
            f"{self.path}/_data/{name}"
            for name in self.folders(partitions, after_version)
        ]
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/_data")
        return reader.parquet(*paths).select(*schema.names)

    def append(self, rows: DataFrame, **progress: Any) -> None:
        """Append rows, creating the table if it does not exist."""
        self.replace(rows, partitions=[], **progress)

    def replace(
        self, rows: DataFrame, partitions: Partitions = None, **progress: Any
    ) -> None:
        """Atomically drop the given partitions and add ``rows``."""
        if self.exists:
            rows = rows.to(self.schema)
        added = dict.fromkeys(self._write(rows), self.version + 1)
        self._commit(rows.schema.toNullable().jsonValue(), added, partitions, progress)

    def convert(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``, allowing a schema change."""
        added = dict.fromkeys(self._write(rows), self.version + 1)
        self._commit(rows.schema.toNullable().jsonValue(), added, None, {})

    def compact(self, max_writes: int = 50) -> None:
        """Compact the small files of partitions with more than ``max_writes`` appends.

        Compacted rows take the latest version among the merged writes, so compact only after all
        incremental readers have caught up.
        """
        write_counts = Counter(map(_parse_partition_name, self._head.folders))
        if fragmented := [
            partition for partition, count in write_counts.items() if count > max_writes
        ]:
            latest_version = max(
                self._head.folders[folder] for folder in self.folders(fragmented)
            )
            compacted = dict.fromkeys(
                self._write(self.read(fragmented)), latest_version
            )
            self._commit(
                self._head.schema,
                compacted,
                fragmented,
                {"row_count": self._head.row_count},
            )

    def drop(self, partitions: Iterable[object], **progress: Any) -> None:
        """Drop whole partitions in a metadata-only commit."""
        self._commit(self._head.schema, {}, partitions, progress)

    def unused_folders(self) -> list[str]:
        """List the data folders that were replaced, dropped or never committed."""
        live_paths = {f"{self.path}/_data/{folder}" for folder in self._head.folders}

        def find_unused(parent: str) -> Iterator[str]:
            for folder in (
                f"{parent}/{name}" for name in self._files.folders_in(parent)
            ):
                if any(path.startswith(f"{folder}/") for path in live_paths):
                    yield from find_unused(folder)
                elif folder not in live_paths:
                    yield folder

        return list(find_unused(f"{self.path}/_data"))

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Binary search for the latest version. Versions have no gaps, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _write(self, rows: DataFrame) -> list[str]:
        """Write rows to a new folder and return the relative path of each partition written."""
        if self.exists and self._head.partition_by != list(self.layout.partition_by):
            raise ValueError(
                f"{self.path} is partitioned by {self._head.partition_by}."
            )
        write_folder = f"write={self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        self.layout.save(rows, f"{self.path}/_data/{write_folder}")
        folders = [write_folder]
        for _ in self.layout.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._files.names_in(f"{self.path}/_data/{folder}")
            ]
        return folders

    def _commit(
        self, schema: dict, added: dict, dropped: Partitions, progress: dict
    ) -> None:
        removed = set(self.folders(dropped))
        progress = self.progress | progress
        row_count = progress.pop("row_count", None)
        if (
            not added
            and not removed
            and (schema, progress) == (self._head.schema, self.progress)
        ):
            return
        retained = {
            name: version
            for name, version in self._head.folders.items()
            if name not in removed
        }
        partition_by = (
            self._head.partition_by if self.exists else list(self.layout.partition_by)
        )
        commit = _Commit(
            self.version + 1,
            schema,
            partition_by,
            retained | added,
            progress,
            row_count,
        )
        self._files.create_text(
            self._commit_path(commit.version), json.dumps(asdict(commit))
        )
        self._head = commit


def _parse_partition_name(folder: str) -> str:
    return "-".join(level.partition("=")[2] for level in folder.split("/")[1:])
