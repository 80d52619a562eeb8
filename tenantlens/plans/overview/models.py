"""Reporting models that define the facts, dimensions and measures available to requests."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, hour, when

from tenantlens.defaults import AS_OF, OWN_TENANT_ID
from tenantlens.functions.endpoints import api_version, reporting_category, sub_category
from tenantlens.functions.operations import user_type_from_name
from tenantlens.functions.times import month_start, week_start
from tenantlens.operators.calendars import date_attributes
from tenantlens.operators.star import StarModel
from tenantlens.plans.activity.aggregates import (
    ROLLUP_CONDITIONS,
    ROLLUP_MEASURES,
    DAILY_COUNTS_TABLE,
    get_daily_rollup,
)
from tenantlens.plans.activity.archive import ActivityArchive
from tenantlens.plans.activity.events import read_events, with_category
from tenantlens.plans.activity.measures import EVENT_CONDITIONS, event_measures_as_of
from tenantlens.plans.api.aggregates import (
    ROLLED_UP_CONDITIONS,
    ROLLED_UP_MEASURES,
    read_current_aggregates,
)
from tenantlens.plans.api.calls import read_calls, read_silver
from tenantlens.plans.api.measures import CALL_CONDITIONS, call_measures_as_of
from tenantlens.plans.directory import dimensions, logs
from tenantlens.plans.tenant import inventory, refreshables
from tenantlens.session import api_host
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.pages import extract_records
from tenantlens.sources.tables import read_table

# Calendar columns for recurring day attributes; the other calendar columns identify date ranges.
_DAY_ATTRIBUTES = ("day", "day_of_week", "day_name", "is_weekend")


class Models:
    """Reporting models over a folder of input tables, each built on demand.

    Given ``lake_dir``, calls and events come from the silver table and the archive published there.
    Requests then skip cleaning, and date filters prune partitions. If the call aggregates there are
    up to date, a request that one of them can serve does not scan the calls table.
    The daily event rollup is used the same way, except for days changed since its last refresh.
    """

    NAMES = (
        "calls",
        "directory",
        "signins",
        "activity",
        "inventory",
        "refreshables",
        "snapshots",
    )

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: datetime = AS_OF,
        lake_dir: str | None = None,
        tenant_id: str = OWN_TENANT_ID,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._as_of = as_of
        self._tenant_id = tenant_id
        self._lake = OutputFolder(spark, lake_dir) if lake_dir else None

    def named(self, name: str) -> StarModel:
        """Build the model with the given name."""
        if name not in self.NAMES:
            raise ValueError(f"Unknown model {name!r}; choose from {list(self.NAMES)}.")
        return getattr(self, name)()

    def calls(self) -> StarModel:
        """Build the model of API calls by application, user, endpoint and date.

        Endpoint and date attributes are derived columns, so they need no join.
        """
        directory = self._table("directory_objects")
        applications = dimensions.application_dimension(directory, self._tenant_id)
        applications = applications.withColumnsRenamed(
            {"display_name": "app_name", "account_enabled": "app_enabled"}
        )
        users = dimensions.user_dimension(directory).withColumnsRenamed(
            {"display_name": "user_name", "account_enabled": "user_enabled"}
        )
        model = StarModel(
            self._with_call_attributes(self._clean_calls()).withColumn(
                "hour", hour("call_time")
            ),
            call_measures_as_of(self._as_of),
            {"app_id": applications, "user_id": users},
            date_ranges=_get_date_range_columns("call_time", "call_date"),
            day_kinds=_DAY_ATTRIBUTES,
            own_conditions=CALL_CONDITIONS,
        )
        rollup_model = replace(
            model, measures=ROLLED_UP_MEASURES, own_conditions=ROLLED_UP_CONDITIONS
        )
        aggregates = {
            name: replace(rollup_model, facts=self._with_call_attributes(df))
            for name, df in (
                read_current_aggregates(self._lake) if self._lake else {}
            ).items()
        }
        return replace(model, aggregates=aggregates)

    def directory(self) -> StarModel:
        """Build the model of users and service principals."""
        return StarModel(self._table("directory_objects"), logs.DIRECTORY_MEASURES)

    def signins(self) -> StarModel:
        """Build the model of sign-ins by user and date."""
        signins = logs.flatten_signins(
            extract_records(self._table("landed_files"), "signIns")
        )
        users = dimensions.user_dimension(self._table("directory_objects"))
        facts = _with_calendar(signins, "created_at")
        return StarModel(facts, logs.SIGNIN_MEASURES, {"user_id": users})

    def activity(self) -> StarModel:
        """Build the model of analytics service audit events by event attributes and date.

        ``user_kind`` is the event's user type, falling back to the type inferred from the user name.
        """
        user_kind = coalesce("user_type", user_type_from_name("user_id"))
        model = StarModel(
            _with_calendar(self._clean_events(), "created_at").withColumn(
                "user_kind", user_kind
            ),
            event_measures_as_of(self._as_of),
            date_ranges=_get_date_range_columns("created_at", "event_date"),
            day_kinds=_DAY_ATTRIBUTES,
            own_conditions=EVENT_CONDITIONS,
        )
        if not self._lake or not (rollup := get_daily_rollup(self._lake)).table.exists:
            return model
        rollup_model = replace(
            model,
            facts=with_category(rollup.read()).withColumns(
                _calendar_columns("event_date")
            ),
            measures=ROLLUP_MEASURES,
            own_conditions=ROLLUP_CONDITIONS,
        )
        return replace(model, aggregates={DAILY_COUNTS_TABLE: rollup_model})

    def inventory(self) -> StarModel:
        """Build the model of current workspaces, items and capacities, distinguished by ``source``."""
        objects = inventory.build_current_inventory(self._table("landed_files"))
        return StarModel(
            inventory.with_object_type(objects), inventory.INVENTORY_MEASURES
        )

    def refreshables(self) -> StarModel:
        """Build the model of the latest refresh counters."""
        latest = refreshables.get_latest_snapshot(self._table("landed_files"))
        return StarModel(latest, refreshables.REFRESHABLE_MEASURES)

    def snapshots(self) -> StarModel:
        """Build the model of refresh counters across all snapshots, by date."""
        snapshots = refreshables.extract_snapshots(self._table("landed_files"))
        return StarModel(
            _with_calendar(snapshots, "snapshot_time"), refreshables.HISTORY_MEASURES
        )

    def _clean_calls(self) -> DataFrame:
        if self._lake:
            return read_silver(self._lake)
        return read_calls(self._spark, self._data_dir)

    def _with_call_attributes(self, df: DataFrame) -> DataFrame:
        """Add attributes derived from ``endpoint`` and ``call_date``, where those columns exist."""
        has_endpoint = col("endpoint").isNotNull()
        attributes = {
            "endpoint": {
                "category": when(has_endpoint, reporting_category("endpoint")),
                "sub_category": sub_category("endpoint"),
                "api_version": when(
                    has_endpoint, api_version("endpoint", api_host(self._spark))
                ),
            },
            "call_date": _calendar_columns("call_date"),
        }
        for column in attributes.keys() & df.columns:
            df = df.withColumns(attributes[column])
        return df

    def _clean_events(self) -> DataFrame:
        if self._lake:
            return with_category(ActivityArchive(self._lake).table.read().drop("hours"))
        return read_events(self._spark, self._data_dir)

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)


def _calendar_columns(time_col: str) -> dict[str, Column]:
    return date_attributes(time_col) | {
        "quarter_name": date_format(time_col, "'Qtr' Q"),
        "month_start": month_start(time_col),
        "week_start": week_start(time_col),
    }


def _get_date_range_columns(time_col: str, date_col: str) -> list[str]:
    return [
        time_col,
        date_col,
        *(name for name in _calendar_columns(time_col) if name not in _DAY_ATTRIBUTES),
    ]


def _with_calendar(facts: DataFrame, time_col: str) -> DataFrame:
    return facts.withColumns(_calendar_columns(time_col) | {"hour": hour(time_col)})
