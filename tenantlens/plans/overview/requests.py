"""Declarative report requests, with results combined into one table with a common schema."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, to_json
from pyspark.sql.types import NumericType

from tenantlens.functions.times import days_before
from tenantlens.operators.joins import union_all
from tenantlens.operators.star import Filters, StarModel
from tenantlens.plans.overview.models import Models


@dataclass(frozen=True)
class Request:
    """The model query for one report visual; see ``StarModel.query``."""

    name: str
    model: str
    measures: Sequence[str]
    by: Sequence[str] = ()
    where: Filters = field(default_factory=dict)
    row_rules: Sequence[Filters] | None = None
    as_slicers: bool = False
    pool_blanks: bool = False

    def answer_from(self, model: StarModel) -> DataFrame:
        """Query ``model`` and return one row per group, with a column per measure."""
        query_args = self.measures, self.by, self.where, self.row_rules
        return model.query(*query_args, self.as_slicers, self.pool_blanks)

    def source_in(self, model: StarModel) -> str:
        """Return the name of the aggregate serving this request, or the model name if none does."""
        return (
            model.aggregate_for(self.measures, self.by, self.where, self.row_rules)
            or self.model
        )


# The visuals of the standard overview page.
OVERVIEW_PAGE = (
    Request(
        "calls by category",
        "calls",
        ["calls", "error_rate", "distinct_users"],
        ["category"],
    ),
    Request(
        "writes of external applications",
        "calls",
        ["calls", "write_calls", "write_rate"],
        by=["app_name", "year_month"],
        where={"api_version": ["v1.0"]},
        row_rules=[{"is_external": [True]}],
    ),
    Request(
        "activity by capacity",
        "activity",
        ["events", "events_30d", "success_rate"],
        by=["capacity_name", "operation_category"],
    ),
    Request(
        "refreshes by kind", "refreshables", ["refreshables", "failure_rate"], ["kind"]
    ),
)


def api_dashboard(as_of: datetime) -> list[Request]:
    """Return the API dashboard charts, each with one measure grouped by one column."""
    make_chart = partial(Request, model="calls", pool_blanks=True)
    recent_filter = {"call_date": col("call_date") >= days_before(as_of, 30).date()}
    return [
        make_chart("volume", measures=["calls"], by=["app_name"]),
        make_chart("errors", measures=["error_rate"], by=["endpoint"]),
        make_chart("recent", measures=["calls"], by=["endpoint"], where=recent_filter),
        make_chart("writes", measures=["write_rate"], by=["endpoint_category"]),
        make_chart("speed", measures=["avg_duration_ms"], by=["year_month"]),
        make_chart("latency", measures=["p95_duration_ms"], by=["app_name"]),
        make_chart("users", measures=["distinct_users"], by=["year_month"]),
        make_chart(
            "denied",
            measures=["calls"],
            by=["endpoint"],
            where={"status_code": [401, 403]},
        ),
    ]


def activity_dashboard(as_of: datetime) -> list[Request]:
    """Return the activity dashboard charts, each with one measure grouped by one column."""

    def make_chart(name: str, measure: str, by: str, **options: Any) -> Request:
        return Request(name, "activity", [measure], [by], pool_blanks=True, **options)

    recent_filter = {"event_date": col("event_date") >= days_before(as_of, 30).date()}
    success_slicer = {"where": {"is_success": [True]}, "as_slicers": True}
    return [
        make_chart("volume", "events", "operation_category"),
        make_chart("success", "success_rate", "year_month"),
        make_chart("refresh_failures", "refresh_failure_rate", "workspace_name"),
        make_chart("recent_exports", "exports", "workspace_name", where=recent_filter),
        make_chart(
            "failures_beside_successes", "failures", "capacity_name", **success_slicer
        ),
        make_chart("workspaces", "workspaces", "capacity_name"),
        make_chart("users", "distinct_users", "year_month"),
        make_chart("datasets", "refreshes", "dataset_name"),
    ]


def query_charts(model: StarModel, charts: Sequence[Request]) -> DataFrame:
    """Return one row per chart and group, including the source table the model selected."""
    results = [
        chart.answer_from(model).select(
            lit(chart.name).alias("request"),
            col(*chart.by).cast("string").alias("group_value"),
            col(*chart.measures).cast("double").alias("value"),
            lit(chart.source_in(model)).alias("answered_from"),
        )
        for chart in charts
    ]
    return union_all(results)


def execute_requests(models: Models, requests: Sequence[Request]) -> DataFrame:
    """Execute the requests and return one row per request, group and measure.

    ``group_key`` is a JSON object of the grouping columns. Numeric results go in ``value``; any
    other result, such as the name of the top endpoint, goes in ``text``.
    """
    get_model = cache(models.named)
    return union_all(
        [_unpivot_measures(r, r.answer_from(get_model(r.model))) for r in requests]
    )


def _unpivot_measures(request: Request, result: DataFrame) -> DataFrame:
    measure_structs = []
    for name in request.measures:
        is_numeric = isinstance(result.schema[name].dataType, NumericType)
        value, text = (col(name), lit(None)) if is_numeric else (lit(None), col(name))
        measure_structs.append(
            struct(
                lit(name).alias("measure"),
                value.cast("double").alias("value"),
                text.cast("string").alias("text"),
            )
        )
    group_key = to_json(struct(*request.by), {"ignoreNullFields": "false"})
    return result.select(
        lit(request.name).alias("request"),
        group_key.alias("group_key"),
        inline(array(*measure_structs)),
    )
