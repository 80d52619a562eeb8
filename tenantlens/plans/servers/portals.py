"""Report portal discovery, availability metrics and outage detection from HTTP probes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    lower,
    split,
    when,
)

from tenantlens.functions.text import contains_any, is_non_empty, is_true
from tenantlens.functions.times import MICROS_PER_SECOND, micros_between
from tenantlens.operators.measures import Measures, Percentile, summarize
from tenantlens.operators.ordered import with_running_total
from tenantlens.operators.ranking import get_first_per_key

# Default report server endpoints and the keywords that identify a portal page.
PORTAL_SCHEMES = ("https://", "http://")
PORTAL_PATHS = ("/reports", "/reportserver")
PORTAL_MARKERS = ("report server", "pbirs")

# Alert thresholds for p95 response time and outage duration.
SLOW_PORTAL_MS = 3000.0
OUTAGE_SECONDS = 120

PROBE_MEASURES = Measures(
    probes="count(*)",
    availability="try_divide(count_if(is_up), count(*))",
    share_4xx="try_divide(count_if(http_status BETWEEN 400 AND 499), count(*))",
    share_5xx="try_divide(count_if(http_status >= 500), count(*))",
    share_no_answer="try_divide(count_if(http_status IS NULL), count(*))",
    p50_ms=Percentile("response_ms", 0.5),
    p95_ms=Percentile("response_ms", 0.95),
)


def read_list_entries(files: DataFrame, source: str, output_col: str) -> DataFrame:
    """Return the distinct non-blank lines of a manually maintained list, trimmed and lowercased."""
    list_files = files.where(col("source") == source)
    lines = list_files.select(explode(split("body", "\n")).alias("line"))
    entries = lines.select(lower(btrim("line", lit(" \t\r"))).alias(output_col))
    return entries.where(is_non_empty(output_col)).distinct()


def discover_portals(files: DataFrame) -> DataFrame:
    """Classify each listed server's default portal URLs using the latest probe per URL."""
    servers = read_list_entries(files, "serverList", "server")
    if servers.isEmpty():
        raise ValueError(
            "No server is listed: land a serverList file with one host name per line."
        )
    candidate_urls = [
        concat(lit(scheme), "server", lit(path))
        for scheme in PORTAL_SCHEMES
        for path in PORTAL_PATHS
    ]
    # Reduce page bodies to boolean flags before the shuffle.
    page_body = lower("body")
    probes = files.where(col("source") == "probe").select(
        lower("path").alias("url"),
        col("fetched_at").alias("checked_at"),
        "file_id",
        "http_status",
        _is_up().alias("reachable"),
        (_is_up() & contains_any(page_body, PORTAL_MARKERS)).alias("likely_portal"),
        (_is_up() & page_body.contains("<title>")).alias("title_match"),
    )
    latest_probes = get_first_per_key(
        probes, ["url"], [desc("checked_at"), desc("file_id")]
    )
    registered_urls = read_list_entries(files, "portalRegister", "url").withColumn(
        "documented", lit(True)
    )
    return (
        servers.withColumn("url", explode(array(*candidate_urls)))
        .join(latest_probes, "url", "left")
        .join(registered_urls, "url", "left")
        .fillna(False)
        .select(
            "server",
            "url",
            "checked_at",
            "http_status",
            "reachable",
            "likely_portal",
            "title_match",
            (col("likely_portal") & ~col("documented")).alias("undocumented"),
        )
    )


def extract_probes(files: DataFrame) -> DataFrame:
    """Extract probes from landed files; ``response_ms`` is null for failed probes."""
    return files.where(col("source") == "probe").select(
        col("path").alias("url"),
        col("fetched_at").alias("probed_at"),
        "file_id",
        "http_status",
        _is_up().alias("is_up"),
        when(_is_up(), col("elapsed_ms")).alias("response_ms"),
    )


def deduplicate_probes(probes: DataFrame) -> DataFrame:
    """Deduplicate probes by URL and timestamp, keeping the first one landed."""
    return get_first_per_key(probes, ["url", "probed_at"], ["file_id"])


def compute_availability(
    probes: DataFrame, slow_ms: float = SLOW_PORTAL_MS
) -> DataFrame:
    """Aggregate probe metrics per URL and flag those whose p95 response time exceeds ``slow_ms``."""
    metrics = summarize(probes, ["url"], PROBE_MEASURES)
    return metrics.withColumn("too_slow", is_true(col("p95_ms") > slow_ms))


def find_down_runs(probes: DataFrame, open_runs: DataFrame | None = None) -> DataFrame:
    """Find runs of consecutive failed probes per URL, regardless of duration.

    ``open_runs`` holds runs from an earlier call that had not recovered before these probes.
    """
    events = probes.select(
        "url",
        col("probed_at").alias("started_at"),
        when(~col("is_up"), col("probed_at")).alias("last_down_at"),
        when(col("is_up"), col("probed_at")).alias("recovered_at"),
        (~col("is_up")).cast("bigint").alias("down_probes"),
    )
    if open_runs is not None:
        events = events.unionByName(open_runs.select(events.columns))

    # Gaps and islands: a run and its recovery probe share the same count of prior successful probes.
    is_up = col("recovered_at").isNotNull().cast("int")
    return (
        with_running_total(events, "ups", is_up, ["url"], ["started_at"])
        .groupBy("url", (col("ups") - is_up).alias("ups_before"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_down_at").alias("last_down_at"),
            F.max("recovered_at").alias("recovered_at"),
            F.sum("down_probes").alias("down_probes"),
        )
        .where(col("down_probes") > 0)
        .drop("ups_before")
    )


def filter_outages(runs: DataFrame, min_seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """Keep runs longer than ``min_seconds``, measured to recovery or else the last failed probe."""
    end_time = coalesce("recovered_at", "last_down_at")
    duration_seconds = micros_between("started_at", end_time) / MICROS_PER_SECOND
    return runs.where(duration_seconds > min_seconds).select(
        "url",
        "started_at",
        "recovered_at",
        "down_probes",
        duration_seconds.alias("duration_seconds"),
    )


def _is_up() -> Column:
    return is_true(col("http_status").between(200, 299))
