"""The API monitoring lakehouse: fourteen tables in three layers, updated in a single run.

Bronze is loaded incrementally, and each downstream incremental table checkpoints the upstream
version it has processed. A run therefore does only the pending work, and an interrupted run can
safely be restarted. Dimensions and all-time aggregates are fully rebuilt from silver.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, unix_micros, zeroifnull

from tenantlens.functions.times import utc
from tenantlens.operators.calendars import build_date_dimension
from tenantlens.operators.incremental import append_unloaded
from tenantlens.operators.keys import KeyIndex
from tenantlens.plans.api import gold
from tenantlens.plans.api.calls import SILVER_COLUMNS, SILVER_LAYOUT
from tenantlens.plans.api.incremental import merge_calls
from tenantlens.plans.directory import dimensions
from tenantlens.plans.directory.logs import (
    summarize_daily_actions,
    flatten_audits,
    flatten_signins,
)
from tenantlens.session import run_concurrently
from tenantlens.sources.catalog import Namespace
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.pages import extract_records
from tenantlens.sources.stored import StoredTable


class _DirectoryLogSpec(NamedTuple):
    """A directory log's source name, bronze and silver table names, and flattening function."""

    source: str
    bronze: str
    silver: str
    flatten: Callable[[DataFrame], DataFrame]

    def records(self, pages: DataFrame) -> DataFrame:
        return extract_records(pages, self.source)


_LOG_SPECS = (
    _DirectoryLogSpec("signIns", "bronze_signins", "signins_silver", flatten_signins),
    _DirectoryLogSpec(
        "directoryAudits", "bronze_audits", "directory_audits_silver", flatten_audits
    ),
)

# Each dimension's primary key and the matching foreign key in the calls table.
_DIMENSION_KEYS = {
    "user_dimension": ("user_id", "user_id"),
    "application_dimension": ("app_id", "app_id"),
    "api_endpoint_dimension": ("endpoint", "endpoint"),
    "calendar_dimension": ("calendar_date", "call_date"),
}

# The call count column of each gold table derived from the calls.
_CALL_COUNT_COLUMNS = {
    "api_calls_gold_daily": "total_calls",
    "api_endpoint_rankings": "calls",
    "api_app_governance": "calls",
}

TABLES = (
    "bronze_calls",
    *(spec.bronze for spec in _LOG_SPECS),
    "api_calls_silver",
    *(spec.silver for spec in _LOG_SPECS),
    *_DIMENSION_KEYS,
    *_CALL_COUNT_COLUMNS,
    "directory_audit_summary",
)

_BRONZE_LAYOUT = Layout(partition_by=["arrival_date"])


class Lakehouse:
    """Manages the lakehouse tables in an output folder."""

    def __init__(self, out: OutputFolder):
        self._out = out

    def load_bronze(
        self, raw_calls: DataFrame, files: DataFrame, cutoff: datetime | None
    ) -> None:
        """Append the calls and log records that arrived before ``cutoff`` and are not yet loaded."""
        if cutoff:
            raw_calls = raw_calls.where(col("time_received") < utc(cutoff))
            files = files.where(col("fetched_at") < utc(cutoff))
        bronze = self._bronze("bronze_calls")
        load_calls = partial(
            append_unloaded, bronze, raw_calls, "time_received", "request_id"
        )
        self._together(
            [
                load_calls,
                *(partial(self._load_records, spec, files) for spec in _LOG_SPECS),
            ]
        )

    def build_silver(self) -> None:
        """Merge new bronze rows into the three silver tables, deduplicating calls and records."""
        self._together(
            [
                self._merge_calls,
                *(partial(self._merge_records, spec) for spec in _LOG_SPECS),
            ]
        )

    def build_dimensions(self, directory: DataFrame, tenant_id: str) -> None:
        """Write dimensions: users and apps from the directory, endpoints and dates from silver."""
        calls = self._calls().read()
        tables = {
            "user_dimension": dimensions.user_dimension(directory),
            "application_dimension": dimensions.application_dimension(
                directory, tenant_id
            ),
            "api_endpoint_dimension": gold.build_endpoint_dimension(calls),
            "calendar_dimension": build_date_dimension(
                calls, "call_date", whole_years=True
            ),
        }
        self._together(
            [partial(self._out.write_table, *table) for table in tables.items()]
        )

    def build_gold(self, as_of: datetime) -> None:
        """Recompute the daily gold partitions with new calls, and rebuild the other gold tables."""
        calls = self._calls().read()
        write = self._out.write_table
        app_names = dimensions.select_registered_names(
            self.read("application_dimension")
        )
        audit_summary = summarize_daily_actions(self.read("directory_audits_silver"))
        self._together(
            [
                self._refresh_daily_gold,
                lambda: write("api_endpoint_rankings", gold.rank_endpoints(calls)),
                lambda: write(
                    "api_app_governance",
                    gold.build_application_review(calls, app_names, as_of),
                ),
                lambda: write("directory_audit_summary", audit_summary),
            ]
        )

    def publish(self, namespace: str) -> None:
        """Register each table so that any session can read it as ``<namespace>.<table>``."""
        Namespace(self._out, namespace).publish_all()

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the named table."""
        table = self._out.stored_table(name)
        return table.read() if table.exists else self._out.read_table(name)

    def reconcile(self) -> dict[str, tuple[int, int | None]]:
        """Count each table's rows and, for dimensions and gold call tables, the calls covered."""
        calls = self._calls().read()

        def compute_counts(name: str) -> tuple[int, int | None]:
            df = calls if name == "api_calls_silver" else self.read(name)
            calls_covered = zeroifnull(F.sum(_CALL_COUNT_COLUMNS.get(name, "count")))
            if name in _DIMENSION_KEYS:
                primary_key, foreign_key = _DIMENSION_KEYS[name]
                df = df.join(
                    calls.groupBy(col(foreign_key).alias(primary_key)).count(),
                    primary_key,
                    "left",
                )
            elif name not in _CALL_COUNT_COLUMNS:
                calls_covered = lit(None)
            return tuple(df.agg(count("*"), calls_covered).first())

        return run_concurrently(
            self._out.spark, {name: partial(compute_counts, name) for name in TABLES}
        )

    def _load_records(self, spec: _DirectoryLogSpec, files: DataFrame) -> None:
        bronze = self._bronze(spec.bronze)
        pages = files.where(col("source") == spec.source)
        append_unloaded(bronze, pages, "fetched_at", "file_id", spec.records)

    def _merge_records(self, spec: _DirectoryLogSpec) -> None:
        """Insert records with new ids into silver.

        Deduplication keeps the earliest fetched copy of a record, so a late-arriving page fetched
        at or before the watermark triggers a full rebuild of silver from bronze.
        """
        bronze = self._bronze(spec.bronze)
        silver = KeyIndex(self._out, spec.silver, "id")
        merged_version = silver.table.progress.get("bronze_version", 0)
        watermark = silver.table.progress.get("fetched_until")
        if merged_version == bronze.version:
            return
        batch = bronze.read(after_version=merged_version)
        fetched_micros = unix_micros("fetched_at")
        earliest_fetch, new_watermark = batch.agg(
            F.min(fetched_micros), greatest(F.max(fetched_micros), lit(watermark))
        ).first()
        if None not in (earliest_fetch, watermark) and earliest_fetch <= watermark:
            silver.table.drop(silver.table.partitions())
            batch = bronze.read()
        silver.add_new(
            spec.flatten(batch),
            bronze_version=bronze.version,
            fetched_until=new_watermark,
        )
        silver.tidy()

    def _merge_calls(self) -> None:
        bronze = self._bronze("bronze_calls")
        silver = self._calls()
        if (
            merged_version := silver.progress.get("bronze_version", 0)
        ) < bronze.version:
            batch = bronze.read(after_version=merged_version)
            merge_calls(silver, batch, SILVER_COLUMNS, bronze_version=bronze.version)

    def _refresh_daily_gold(self) -> None:
        silver = self._calls()
        daily_gold = self._out.stored_table(
            "api_calls_gold_daily", Layout(["call_date"], ["app_id"])
        )
        stale_partitions = silver.partitions(
            after_version=daily_gold.progress.get("silver_version", 0)
        )
        if stale_partitions or not daily_gold.exists:
            daily_gold.replace(
                gold.build_daily_gold(silver.read(stale_partitions)),
                stale_partitions,
                silver_version=silver.version,
            )
        silver.compact()

    def _bronze(self, name: str) -> StoredTable:
        return self._out.stored_table(name, _BRONZE_LAYOUT)

    def _calls(self) -> StoredTable:
        return self._out.stored_table("api_calls_silver", SILVER_LAYOUT)

    def _together(self, actions: list[Callable[[], object]]) -> None:
        run_concurrently(self._out.spark, dict(enumerate(actions)))
