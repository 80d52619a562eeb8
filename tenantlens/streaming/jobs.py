"""Entry points for the streaming jobs.

Each job reads the Parquet files that arrive in ``inbox`` and returns its output table once it has
caught up. Rerunning a job with the same ``out_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tenantlens.plans.activity.measures import SPIKE_FACTOR
from tenantlens.plans.servers.portals import OUTAGE_SECONDS
from tenantlens.sources.outputs import OutputFolder
from tenantlens.streaming.activity import ArchiveFeed, SpikeAlerts, events_once
from tenantlens.streaming.backups import (
    BACKUP_TIMEOUT_MINUTES,
    OverdueBackups,
    find_unmatched_starts,
)
from tenantlens.streaming.consents import ConsentBridge
from tenantlens.streaming.hourly import HourlyCalls, RefreshRateAlerts
from tenantlens.streaming.outages import OutageTracker
from tenantlens.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    append_stream_to_parquet,
    consume,
    read_inbox,
)
from tenantlens.streaming.traffic import aggregate_traffic_windows


def stream_activity_archive(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate and archive audit events, no matter how late they or their duplicates arrive."""
    out = OutputFolder(spark, out_dir)
    feed = ArchiveFeed(out)
    consume(feed, inbox, "activity_events", out, pace)
    return feed.result.read().select(
        "event_id",
        "row_id",
        "fetched_at",
        "created_at",
        "operation",
        "user_id",
        "workspace_name",
        "is_success",
    )


def stream_activity_feed(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    lateness: str = "2 hours",
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Emit deduplicated audit events immediately, with bounded state, for tools that tail a feed.

    The run report counts the rows dropped for arriving more than ``lateness`` late.
    Running ``stream_activity_archive`` on the same inbox captures those rows too.
    """
    events = events_once(read_inbox(spark, inbox, "activity_events", pace), lateness)
    return append_stream_to_parquet(
        events, OutputFolder(spark, out_dir), "activity_feed", pace
    )


def stream_activity_spike_alerts(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    factor: float = SPIKE_FACTOR,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Alert when a capacity's daily event count exceeds ``factor`` times its moving average."""
    out = OutputFolder(spark, out_dir)
    alerts = SpikeAlerts(out, factor)
    consume(alerts, inbox, "activity_events", out, pace)
    return alerts.result.read()


def stream_api_hourly_gold(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly call metrics per application, recomputing hours that receive late calls."""
    out = OutputFolder(spark, out_dir)
    hourly_calls = HourlyCalls(out)
    consume(hourly_calls, inbox, "api_calls", out, pace)
    return hourly_calls.read()


def stream_api_live_traffic(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    window: str = "1 hour",
    lateness: str = "1 hour",
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Write API traffic metrics for each finalized window to an append-only dashboard feed.

    The run report counts the calls that arrived too late for their window.
    """
    out = OutputFolder(spark, out_dir)
    windows = aggregate_traffic_windows(
        read_inbox(spark, inbox, "api_calls", pace), window, lateness
    )
    return append_stream_to_parquet(windows, out, "api_live_traffic", pace)


def stream_refresh_rate_alerts(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    limit: int = 10,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Alert when a user triggers more than ``limit`` interactive refreshes in a clock hour."""
    out = OutputFolder(spark, out_dir)
    alerts = RefreshRateAlerts(out, limit)
    consume(alerts, inbox, "report_executions", out, pace)
    return alerts.read()


def stream_portal_outages(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    min_seconds: int = OUTAGE_SECONDS,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Detect portal outages from probes, storing ongoing outages and closing them on recovery."""
    out = OutputFolder(spark, out_dir)
    tracker = OutageTracker(out)
    consume(tracker, inbox, "landed_files", out, pace)
    return tracker.read(min_seconds)


def stream_backup_overdue_alerts(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    minutes: int = BACKUP_TIMEOUT_MINUTES,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Alert on backups unfinished after ``minutes``, updating the alerts as end events arrive."""
    out = OutputFolder(spark, out_dir)
    alerts = OverdueBackups(out, minutes)
    consume(alerts, inbox, "landed_files", out, pace)
    return alerts.read()


def stream_backup_watchdog(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    minutes: int = BACKUP_TIMEOUT_MINUTES,
    lateness: str = "15 days",
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Write one final alert per overdue backup to an append-only ticketing feed.

    ``lateness`` must cover the interval between two fetches of a log, two weeks by default. The run
    report counts the events that arrived later than that.
    """
    overdue = find_unmatched_starts(
        read_inbox(spark, inbox, "landed_files", pace), minutes, lateness
    )
    return append_stream_to_parquet(
        overdue, OutputFolder(spark, out_dir), "backup_watchdog", pace
    )


def stream_consent_upsert(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert consent decisions into the sharing bridge table so withdrawals apply immediately."""
    out = OutputFolder(spark, out_dir)
    bridge = ConsentBridge(out)
    consume(bridge, inbox, "customer_consents", out, pace)
    return bridge.read()
