"""The folder in which a job publishes its tables, exports and run reports.

Each write of an output creates a new *version*, a plain folder of Parquet, CSV or JSON::

    gold_endpoint_rankings/v000001/
    gold_endpoint_rankings/v000002/_SUCCESS

The latest complete version supersedes all earlier ones. A failed run therefore leaves the previous
version current, and files are never removed while they are being read.
"""

import json
import logging
import re
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tenantlens.session import new_work_dir, configure_session, run_concurrently
from tenantlens.sources.files import FileSystem
from tenantlens.sources.formats import CSV_WRITE_OPTIONS, JSON_WRITE_OPTIONS
from tenantlens.sources.layout import FLAT, Layout
from tenantlens.sources.stored import StoredTable

logger = logging.getLogger(__name__)


class OutputFolder:
    """Named outputs under one folder, by default a new one in the shared work directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = configure_session(spark)
        self.path = path or new_work_dir(spark)
        self._files = FileSystem(spark, self.path)

    def subfolder(self, name: str) -> "OutputFolder":
        """Return an output folder nested in this one."""
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def stored_table(self, name: str, layout: Layout = FLAT) -> StoredTable:
        """Open a table that is updated incrementally across runs rather than overwritten."""
        return StoredTable(self.spark, f"{self.path}/{name}", layout)

    def tables(self) -> list[str]:
        """List the Parquet tables directly in this folder, both overwritten and incremental."""
        names = (name for name in self._files.folders_in(self.path) if "." not in name)
        return [
            name
            for name in names
            if self._complete(name) or self.stored_table(name).exists
        ]

    def location(self, name: str) -> str:
        """Return the path of the output's latest complete version."""
        for version_path in reversed(self._editions(name)):
            if self._files.exists(f"{version_path}/_SUCCESS"):
                return version_path
        raise FileNotFoundError(f"{self.path} holds no {name}.")

    def write_table(self, name: str, df: DataFrame, layout: Layout = FLAT) -> DataFrame:
        """Replace a Parquet table with ``df`` and read the written data back."""
        self._publish(name, layout.writer(df).format("parquet"))
        return self.read_table(name, df.schema).select(df.columns)

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the current version of a Parquet table."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.location(name))

    def export(self, name: str, df: DataFrame, separator: str = ",") -> int:
        """Replace a ``.csv`` or ``.json`` export and return the number of rows written."""
        file_format = name.rpartition(".")[2]
        options = {
            "csv": {**CSV_WRITE_OPTIONS, "sep": separator},
            "json": JSON_WRITE_OPTIONS,
        }
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write
        self._publish(name, writer.format(file_format).options(**options[file_format]))
        return observation.get["rows"]

    def export_all(self, exports: Mapping[str, DataFrame]) -> dict[str, int]:
        """Write several exports concurrently and return the row count of each."""
        writes = {name: partial(self.export, name, df) for name, df in exports.items()}
        return run_concurrently(self.spark, writes)

    def report(self, job: str, metrics: Mapping[str, Any]) -> None:
        """Log a run's metrics and save them under ``_reports``, one JSON file per run."""
        text = json.dumps(metrics, ensure_ascii=False, default=str)
        logger.info("%s: %s", job, text)
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        self._files.create_text(f"{self.path}/_reports/{job}/{timestamp}.json", text)

    def latest_report(self, job: str) -> dict[str, Any] | None:
        """Return the metrics of the job's latest run in this folder, if any."""
        folder = f"{self.path}/_reports/{job}"
        runs = self._files.names_in(folder)
        return (
            json.loads(self._files.read_text(f"{folder}/{runs[-1]}")) if runs else None
        )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded, purged or uncommitted data that no output references.

        The library never deletes data. The folder's owner may delete these while no job is running.
        """
        unused = []
        for name in self._files.folders_in(self.path):
            if versions := self._editions(name):
                current = self._complete(name)[-1:]
                unused += [version for version in versions if version not in current]
            elif (table := self.stored_table(name)).exists:
                unused += table.unused_folders()
            else:
                unused += self.subfolder(name).unused_folders()
        return unused

    def _editions(self, name: str) -> list[str]:
        folder = f"{self.path}/{name}"
        names = self._files.folders_in(folder)
        return [
            f"{folder}/{version}"
            for version in names
            if re.fullmatch(r"v\d{6}", version)
        ]

    def _complete(self, name: str) -> list[str]:
        return [
            path
            for path in self._editions(name)
            if self._files.exists(f"{path}/_SUCCESS")
        ]

    def _publish(self, name: str, writer: DataFrameWriter) -> None:
        next_version = (
            max((int(path[-6:]) for path in self._editions(name)), default=0) + 1
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.save(f"{self.path}/{name}/v{next_version:06d}")
