"""Execution log analysis: failures, slow reports and render validation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, desc_nulls_last, expr, lit, when

from tenantlens.functions.text import is_non_empty, is_true, null_to_empty
from tenantlens.functions.times import week_start
from tenantlens.functions.urls import flat_file_name, build_render_url
from tenantlens.operators.joins import attach, lookup
from tenantlens.operators.measures import Measures, summarize
from tenantlens.operators.ordered import with_running_total
from tenantlens.operators.percentiles import exact_percentiles
from tenantlens.operators.ranking import get_top_n_per_group
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources.tables import repartition_small_input

SUCCESS = "rsSuccess"

# Both expressions evaluate to null if any of their input columns is null.
IS_FAILED = f"lower(status) <> lower('{SUCCESS}')"
TOTAL_MS = "time_data_retrieval + time_processing + time_rendering"

EXECUTION_MEASURES = Measures(
    runs="count(*)",
    last_run="max(time_start)",
    failure_share=f"try_divide(count_if({IS_FAILED}), count(*))",
    avg_ms=f"avg({TOTAL_MS})",
    whole_avg_ms=f"sum({TOTAL_MS}) DIV nullif(count({TOTAL_MS}), 0)",
)


def filter_renders(executions: DataFrame) -> DataFrame:
    """Return only report render executions."""
    return executions.where(col("item_action") == "Render")


def with_usage(items: DataFrame, executions: DataFrame, path_column: str) -> DataFrame:
    """Add each item's ``runs`` and ``last_run``, using ``path_column`` as the join key."""
    usage = summarize(
        executions, ["item_path"], EXECUTION_MEASURES.pick("runs", "last_run")
    )
    return lookup(
        items, usage.withColumnRenamed("item_path", path_column), path_column
    ).fillna({"runs": 0})


def find_failures_since(executions: DataFrame, since: datetime) -> DataFrame:
    """Return failed executions that started at or after ``since``, numbered newest first."""
    failed = executions.where((col("time_start") >= since) & expr(IS_FAILED))
    detail_columns = [
        "item_path",
        "user_name",
        "time_start",
        "time_data_retrieval",
        "time_processing",
        "time_rendering",
        "status",
        "byte_count",
        "row_count",
    ]
    newest_first = [desc("time_start"), desc("log_entry_id")]
    return (
        failed.select("log_entry_id", *detail_columns)
        .transform(with_running_total, "recency", lit(1), keys=[], order=newest_first)
        .select("log_entry_id", "recency", *detail_columns)
    )


def find_recurring_errors(executions: DataFrame, min_days: int) -> DataFrame:
    """Return per-item errors seen on at least ``min_days`` days, with affected user counts."""
    measures = {
        "failures": "count(*)",
        "days": "count(DISTINCT date(time_start))",
        "users": "count(DISTINCT nullif(lower(user_name), ''))",
        "first_failure": "min(time_start)",
        "last_failure": "max(time_start)",
    }
    failed = executions.where(IS_FAILED).fillna("", ["item_path"])
    return summarize(failed, ["item_path", "status"], measures).where(
        col("days") >= min_days
    )


def rank_slowest_items(executions: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` items by mean execution time, in whole milliseconds."""
    per_item = summarize(
        executions.fillna("", ["item_path"]),
        ["item_path"],
        EXECUTION_MEASURES.pick(avg_ms="whole_avg_ms", runs="runs"),
    )
    ranked = get_top_n_per_group(
        per_item, [], [desc_nulls_last("avg_ms"), "item_path"], top_n
    )
    return ranked.select("position", *per_item.columns)


def rank_slowest_reports_by_week(executions: DataFrame, top_n: int) -> DataFrame:
    """Return each week's ``top_n`` slowest reports by mean render time.

    Percentiles are computed only for those reports.
    """
    keys = ["week_start", "item_path"]
    renders = (
        filter_renders(executions)
        .where(is_non_empty("item_path"))
        .withColumns(
            {"week_start": week_start("time_start"), "total_ms": expr(TOTAL_MS)}
        )
    )
    weekly_stats = summarize(
        renders, keys, EXECUTION_MEASURES.pick("avg_ms", "failure_share", "runs")
    )
    valid_stats = weekly_stats.where(col("avg_ms").isNotNull())
    slowest = checkpoint_dataframe(
        get_top_n_per_group(
            valid_stats, ["week_start"], [desc("avg_ms"), "item_path"], top_n
        )
    )
    # Safe to broadcast: ``slowest`` has at most ``top_n`` rows per calendar week.
    slow_report_renders = renders.join(broadcast(slowest), keys, "left_semi")
    percentiles = exact_percentiles(
        slow_report_renders, keys, "total_ms", {"p50_ms": 0.5, "p95_ms": 0.95}
    )
    return attach(slowest, percentiles, keys).select(
        "week_start",
        "position",
        "item_path",
        col("runs").alias("renders"),
        "avg_ms",
        "p50_ms",
        "p95_ms",
        "failure_share",
    )


def check_renders(executions: DataFrame, server_url: str) -> DataFrame:
    """Classify each render as OK or KO, with the URL and file name needed to reproduce it.

    A render with a success status but an empty response is also KO.
    """
    path = null_to_empty("item_path")
    render_format = when(is_non_empty("render_format"), col("render_format")).otherwise(
        "PDF"
    )
    error = (
        when(col("status").isNull(), "No status")
        .when(col("status") != SUCCESS, col("status"))
        .when(~is_true(col("byte_count") > 0), "Empty response")
    )
    return repartition_small_input(filter_renders(executions)).select(
        "log_entry_id",
        render_format.alias("render_format"),
        flat_file_name(path, render_format).alias("output_name"),
        build_render_url(
            server_url, path, render_format, col("report_parameters")
        ).alias("url"),
        when(error.isNull(), "OK").otherwise("KO").alias("verdict"),
        error.alias("error"),
    )
