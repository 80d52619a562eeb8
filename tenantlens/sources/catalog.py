"""Register outputs in the Spark catalog for SQL and other sessions, without copying data.

Each published name is a view over an external table that references one edition or version.
Republishing atomically points the view at a new external table, so readers see either the old or
the new rows, and no session has to refresh a cached file listing.
"""

import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tenantlens.sources.files import FileSystem
from tenantlens.sources.layout import passing_table
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.stored import StoredTable

# Progress metadata key listing a stored table's layout-only columns, which are not published.
INTERNAL_COLUMNS = "internal_columns"

_IDENTIFIER_PATTERN = re.compile(r"[a-z]\w*", re.ASCII)
_publish_lock = threading.Lock()


class Namespace:
    """A catalog database that exposes an output folder's Parquet tables as views.

    Spark's in-memory catalog lasts only as long as the application. Without a metastore, call
    ``publish_all`` in each new application to register the views again.
    """

    def __init__(self, out: OutputFolder, name: str):
        self.name = _validate_identifier(name)
        self._out = out
        self._spark = out.spark
        self._files = FileSystem(out.spark, out.path)
        location = _quote_sql_string(self._files.qualified(f"{out.path}/_catalog"))
        for database in (name, f"{name}_files"):
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )

    def publish(self, name: str) -> None:
        """Publish the table's current version as the view ``<namespace>.<name>``."""
        database = f"{self.name}_files"
        prefix = f"{_validate_identifier(name)}__"
        with _publish_lock:
            tables = self._spark.sql(
                f"SHOW TABLES IN {database} LIKE '{prefix}[0-9]+'"
            ).collect()
            versions = sorted(
                int(table.tableName.removeprefix(prefix)) for table in tables
            )
            target = f"{database}.{prefix}{max(versions, default=0) + 1}"
            if (stored := self._out.stored_table(name)).exists:
                _register_external_table(stored, target)
                internal_cols = stored.progress.get(INTERNAL_COLUMNS, ())
                self.link(
                    name,
                    target,
                    [c for c in stored.schema.names if c not in internal_cols],
                )
            else:
                self._declare_edition(name, target)
                self.link(name, target)
            # Keep the previous version for queries already planned on it. DROP deletes no files.
            for version in versions[:-1]:
                self._spark.sql(f"DROP TABLE {database}.{prefix}{version}")

    def publish_all(self) -> list[str]:
        """Publish every Parquet table in the output folder and return the published names."""
        names = [
            name for name in self._out.tables() if _IDENTIFIER_PATTERN.fullmatch(name)
        ]
        for name in names:
            self.publish(name)
        return names

    def link(self, name: str, target: str, columns: Sequence[str] = ()) -> None:
        """Point the view ``<namespace>.<name>`` at ``target``, optionally selecting ``columns``."""
        projection = ", ".join(f"`{column}`" for column in columns) or "*"
        view = f"{self.name}.{_validate_identifier(name)}"
        query = f"SELECT {projection} FROM {target}"
        self._spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
        self._spark.sql(f"ALTER VIEW {view} AS {query}")

    def _declare_edition(self, name: str, table: str) -> None:
        folder = self._out.location(name)
        self._spark.catalog.createTable(table, self._files.qualified(folder), "parquet")
        if self._files.folders_in(folder):
            self._spark.catalog.recoverPartitions(table)


@contextmanager
def declared(table: StoredTable) -> Iterator[DataFrame]:
    """Read a stored table through the catalog, Spark's only source of bucketing metadata."""
    with passing_table(table.spark) as name:
        _register_external_table(table, name)
        yield table.spark.table(name).select(table.schema.names)


def _register_external_table(table: StoredTable, name: str) -> None:
    """Create an external table whose partitions are exactly the committed directories."""
    partitions = [
        dict(part.split("=", 1) for part in path.split("/")) for path in table.folders()
    ]
    partition_by = ", ".join(
        f"`{col}`" for col in (partitions[0] if partitions else ["write"])
    )
    buckets = table.layout.buckets
    location = FileSystem(table.spark, table.path).qualified(f"{table.path}/_data")
    table.spark.sql(
        f"CREATE TABLE {name} ({table.schema.toDDL()}, write STRING) USING parquet"
        f" PARTITIONED BY ({partition_by}) LOCATION {_quote_sql_string(location)}"
        + (
            f" CLUSTERED BY (`{buckets.key}`) INTO {buckets.count} BUCKETS"
            if buckets
            else ""
        )
    )
    if partitions:
        table.spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(map(_format_partition_spec, partitions))}"
        )


def _format_partition_spec(folder: dict[str, str]) -> str:
    assignments = (
        f"`{column}` = {'NULL' if value == '__HIVE_DEFAULT_PARTITION__' else _quote_sql_string(unquote(value))}"
        for column, value in folder.items()
    )
    return f"PARTITION ({', '.join(assignments)})"


def _quote_sql_string(value: str) -> str:
    return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"A name in the catalog is a lower-case word, got {name!r}.")
    return name
