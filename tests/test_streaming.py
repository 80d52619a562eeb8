import os
import random
from datetime import date, timedelta
from itertools import count, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tenantlens.plans.servers.jobs import portal_outages
from tenantlens.sources import schemas
from tenantlens.sources.layout import Layout
from tenantlens.streaming import jobs
from tenantlens.streaming.activity import SpikeAlerts
from tenantlens.streaming.backups import OverdueBackups
from tenantlens.streaming.consents import ConsentBridge
from tenantlens.streaming.hourly import HourlyCalls
from tenantlens.streaming.outages import OutageTracker
from tenantlens.streaming.runner import StreamOptions
from tests.builders import (
    arrow_table,
    utc_timestamp,
    make_api_call,
    event,
    make_landed_file,
    make_probe,
    refresh,
)
from tests.comparison import assert_rows, collect_sorted_rows


@pytest.fixture
def stream(spark, tmp_path, out):
    """Provide a runner that writes one file per batch, restarts the job and returns its rows."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run(job, table_name, *batches, columns="*", **options):
        for rows in batches:
            table = arrow_table(schemas.TABLES[table_name], rows)
            pq.write_table(table, input_dir / f"{next(file_ids)}.parquet")
        return collect_sorted_rows(
            job(spark, str(input_dir), out.path, **options).select(columns)
        )

    return run


def test_archive_deduplicates_across_runs_keeping_first_record(stream):
    def run_archive(*batches):
        columns = ["event_id", "operation"]
        return stream(
            jobs.stream_activity_archive, "activity_events", *batches, columns=columns
        )

    assert run_archive() == []
    first_batch = [
        event("2026-03-30T10:00:00", id="a", operation="first"),
        event(None, id=None),
    ]
    late_batch = [
        event("2020-01-01T00:00:00", id=event_id, operation="later")
        for event_id in "Ab"
    ]
    assert run_archive(first_batch) == [("a", "first")]
    assert run_archive(late_batch) == run_archive() == [("a", "first"), ("b", "later")]


def test_hourly_gold_applies_late_calls_after_failure_between_writes(
    stream, monkeypatch
):
    def run_gold(*batches):
        return stream(jobs.stream_api_hourly_gold, "api_calls", *batches)

    on_time_calls = [
        make_api_call("2026-03-01 10:10", user_id="a"),
        make_api_call("2026-03-01 15:00"),
    ]
    late_calls = [
        on_time_calls[0],
        make_api_call("2026-03-01 10:59", "2026-03-04", response_status_code=500),
    ]
    afternoon_row = (utc_timestamp("2026-03-01 15:00"), "app", 1, 0, 100.0, 1, 100.0)
    assert run_gold(on_time_calls) == [
        (utc_timestamp("2026-03-01 10:00"), "app", 1, 0, 100.0, 1, 100.0),
        afternoon_row,
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HourlyCalls, "measure", lambda *_: 1 / 0)
        run_gold(late_calls)
    assert run_gold() == [
        (utc_timestamp("2026-03-01 10:00"), "app", 2, 1, 100.0, 2, 100.0),
        afternoon_row,
    ]


def test_late_events_retract_spike_alert_and_replay_is_idempotent(stream, monkeypatch):
    def run_alerts(*batches):
        return stream(jobs.stream_activity_spike_alerts, "activity_events", *batches)

    def make_events(day, num_events):
        return [
            event(f"2026-03-0{day}T12:00:00", capacity_id="c")
            for _ in range(num_events)
        ]

    assert run_alerts(make_events(1, 1) + make_events(2, 9)) == [
        ("c", date(2026, 3, 2), 9, 5.0)
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SpikeAlerts, "_judge", lambda _: 1 / 0)
        run_alerts(make_events(1, 1))
    assert run_alerts() == [("c", date(2026, 3, 2), 9, 5.5)]
    assert run_alerts(make_events(1, 1)) == []


def test_feed_deduplicates_evicts_state_and_drops_late_rows_that_archive_keeps(
    spark, stream, out
):
    def run_feed(*batches):
        return stream(
            jobs.stream_activity_feed, "activity_events", *batches, columns="event_id"
        )

    def make_event(hour, event_id):
        return event(f"2026-03-01T{hour:02}:00:00", id=event_id)

    invalid_events = [
        event("n/a", id="undated"),
        event("2099-01-01T00:00:00", id="future"),
        make_event(9, None),
    ]
    assert run_feed([make_event(10, "a"), make_event(10, "A"), *invalid_events]) == [
        ("a",)
    ]
    assert out.latest_report("stream_activity_feed")["unusable"] == 3
    assert run_feed([make_event(10, "a"), make_event(9, "b"), make_event(20, "c")]) == [
        ("a",),
        ("b",),
        ("c",),
    ]
    state_df = spark.read.format("statestore").load(
        f"{out.path}/_checkpoints/activity_feed"
    )
    assert collect_sorted_rows(state_df.select("key.event_id")) == [("c",)]

    assert run_feed([make_event(10, "a"), make_event(11, "late")]) == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert out.latest_report("stream_activity_feed")["dropped_as_late"] == 2
    archived_rows = stream(
        jobs.stream_activity_archive, "activity_events", columns="event_id"
    )
    assert [event_id for (event_id,) in archived_rows] == [
        "a",
        "b",
        "c",
        "future",
        "late",
        "undated",
    ]


def make_log_chunk(fetch_time, *events, path="log"):
    """Build a synthetic server log chunk from ``<database> <HH:MM> <start|end>`` events."""
    lines = (
        f"2026-03-01 {time}:00 INFO Backup class=32 subclass={1 + (event_type == 'end')} database={database}"
        for database, time, event_type in map(str.split, events)
    )
    return make_landed_file(
        "serverLog", f"2026-03-01 {fetch_time}", "\n".join(lines), path=path
    )


def test_overdue_alert_is_raised_after_deadline_then_updated_or_retracted(
    stream, monkeypatch
):
    def run_alerts(*chunks):
        rows = stream(jobs.stream_backup_overdue_alerts, "landed_files", list(chunks))
        return {row[1]: (row[4] and f"{row[4]:%H:%M}", row[5]) for row in rows}

    starts = [f"{database} 10:00 start" for database in ("timely", "slow", "restarted")]
    assert (
        run_alerts(
            make_log_chunk("10:30", *starts), make_probe("not a log", "2026-03-09", 200)
        )
        == {}
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(OverdueBackups, "_context_of", lambda *_: 1 / 0)
        run_alerts(make_log_chunk("10:31", "other 10:20 start", path="another log"))
    assert run_alerts() == dict.fromkeys(
        ["timely", "slow", "restarted"], (None, "no_end")
    )

    later_events = [
        "timely 10:30 end",
        "slow 10:31 end",
        "restarted 10:05 start",
        "restarted 10:10 end",
    ]
    assert run_alerts(make_log_chunk("10:51", *starts, *later_events)) == {
        "slow": ("10:31", "ended_late"),
        "restarted": (None, "no_end"),
        "other": (None, "no_end"),
    }


def test_overdue_alerts_match_reference_implementation_for_out_of_order_events(
    frame, out
):
    rng = random.Random(3)
    times = [
        utc_timestamp("2026-03-01") + timedelta(minutes=10 * step)
        for step in range(100)
    ]
    events = [
        (rng.choice("ab"), rng.choice(times), rng.random() < 0.5) for _ in range(120)
    ]
    for batch_end in range(30, 121, 30):
        event_specs = [
            f"{database} {time:%H:%M} {'end' if is_end else 'start'}"
            for database, time, is_end in events
        ]
        chunk = make_log_chunk(
            f"{10 + batch_end // 30}:00", *event_specs[batch_end - 30 : batch_end]
        )
        OverdueBackups(out).add(frame(schemas.LANDED_FILES, [chunk]))

        expected = []
        seen = sorted(set(events[:batch_end]))
        for (database, start, is_end), (
            next_database,
            next_time,
            next_is_end,
        ) in pairwise([*seen, (None,) * 3]):
            deadline = start + timedelta(minutes=30)
            end = next_time if next_is_end and next_database == database else None
            if (
                not is_end
                and deadline < chunk["fetched_at"]
                and (end is None or end > deadline)
            ):
                expected.append(
                    (
                        "log",
                        database,
                        start,
                        deadline,
                        end,
                        "ended_late" if end else "no_end",
                    )
                )
        assert_rows(OverdueBackups(out).read(), *expected)
    with pytest.raises(ValueError, match="30 minutes"):
        OverdueBackups(out, minutes=5)


def test_watchdog_alerts_once_across_restarts_and_counts_dropped_late_events(
    stream, out
):
    def run_watchdog(*chunks):
        job = jobs.stream_backup_watchdog
        columns = ["database_name", "started_at"]
        return stream(
            job, "landed_files", list(chunks), columns=columns, lateness="1 hour"
        )

    starts = [
        f"{database} 10:00 start"
        for database in ("timely", "lost", "lost", "restarted")
    ]
    assert (
        run_watchdog(
            make_log_chunk(
                "10:20", *starts, "restarted 10:05 start", "skewed 23:00 end"
            )
        )
        == []
    )
    end_events_chunk = make_log_chunk(
        "11:00", "timely 10:30 end", "restarted 10:10 end"
    )
    expected_alerts = [
        ("lost", utc_timestamp("2026-03-01 10:00")),
        ("restarted", utc_timestamp("2026-03-01 10:00")),
    ]
    assert (
        run_watchdog(
            end_events_chunk, make_log_chunk("11:40", path="another, silent log")
        )
        == expected_alerts
    )
    assert run_watchdog(make_log_chunk("12:00", "lost 10:15 end")) == expected_alerts
    report = out.latest_report("stream_backup_watchdog")
    assert (report["rows_read"], report["dropped_as_late"]) == (1, 1)


def test_late_refreshes_count_toward_a_single_rate_alert(stream):
    def run_alerts(*batches):
        return stream(
            jobs.stream_refresh_rate_alerts, "report_executions", *batches, limit=2
        )

    def make_refreshes(user_name, *minutes):
        format_start = "2026-03-01 10:{}".format
        return [
            refresh(format_start(m), request_type="Interactive", user_name=user_name)
            for m in minutes
        ]

    initial_refreshes = make_refreshes("Ann", 20, 30)
    assert run_alerts(initial_refreshes + make_refreshes("", 20, 21, 22)) == []
    assert run_alerts(initial_refreshes + make_refreshes("ANN", 10)) == [
        (
            "ann",
            utc_timestamp("2026-03-01 10:00"),
            3,
            utc_timestamp("2026-03-01 10:10"),
            utc_timestamp("2026-03-01 10:30"),
        )
    ]


def test_stale_consent_does_not_overwrite_withdrawal(stream):
    def run_upsert(*batches, **options):
        columns = ["bridge_id", "shared"]
        job = jobs.stream_consent_upsert
        return stream(job, "customer_consents", *batches, columns=columns, **options)

    granted = [("2", "c", "insurance", True, utc_timestamp("2026-01-01"))]
    withdrawn = [("1", "c", "insurance", False, utc_timestamp("2026-02-01"))]
    undated = [("3", "c", "insurance", True, None)]
    assert run_upsert(granted) == [("2", True)]
    assert run_upsert(
        withdrawn, undated, granted, pace=StreamOptions(files_per_batch=1)
    ) == [("1", False)]


def test_ongoing_outage_is_stored_and_closed_on_recovery(stream):
    def run_outages(*probes):
        landed_files = [
            make_probe("u", f"2026-03-01 10:0{minute}", status, file_id=file_id)
            for file_id, minute, status in probes
        ]
        return stream(jobs.stream_portal_outages, "landed_files", landed_files)

    start = utc_timestamp("2026-03-01 10:01")
    assert run_outages((1, 0, 200), (2, 1, 503), (3, 3, None), (5, 4, 200)) == [
        ("u", start, utc_timestamp("2026-03-01 10:04"), 2, 180.0)
    ]
    # A duplicate of the last probe with a lower file_id shows the portal was still down.
    assert run_outages((4, 4, 503)) == [("u", start, None, 3, 180.0)]
    assert run_outages((6, 7, 200), (7, 8, 503)) == [
        ("u", start, utc_timestamp("2026-03-01 10:07"), 3, 360.0)
    ]


@pytest.mark.parametrize("in_order", [True, False])
def test_outages_match_batch_job_regardless_of_micro_batch_boundaries(
    spark, frame, out, awkward_dir, in_order
):
    files = pq.read_table(f"{awkward_dir}/landed_files.parquet").to_pylist()
    probes = [file for file in files if file["source"] == "probe"]
    random.Random(4).shuffle(probes)
    if in_order:
        probes.sort(key=lambda file: file["fetched_at"])
    for batch in (probes[:90], probes[90:201], probes[201:]):
        OutageTracker(out).add(frame(schemas.LANDED_FILES, batch))
    assert collect_sorted_rows(OutageTracker(out).read(120)) == collect_sorted_rows(
        portal_outages(spark, awkward_dir)
    )


def test_live_traffic_emits_closed_windows_once_and_counts_dropped_late_rows(
    stream, out
):
    def run_live_traffic(*batches):
        columns = ["window_start", "calls", "distinct_users"]
        return stream(
            jobs.stream_api_live_traffic, "api_calls", *batches, columns=columns
        )

    first_call = make_api_call("2026-03-01 10:50", user_id="a")
    assert (
        run_live_traffic([first_call, first_call, make_api_call("2026-03-01 11:30")])
        == []
    )
    call_within_watermark = make_api_call("2026-03-01 10:40", user_id="b")
    closed_windows = [(utc_timestamp("2026-03-01 10:00"), 2, 2)]
    assert (
        run_live_traffic(
            [first_call, call_within_watermark, make_api_call("2026-03-01 12:30")]
        )
        == closed_windows
    )
    assert out.latest_report("stream_api_live_traffic")["dropped_as_late"] == 0
    assert (
        run_live_traffic(
            [
                make_api_call("2026-03-01 10:05"),
                make_api_call("2026-03-01 10:06"),
                make_api_call("2026-03-01 12:00"),
            ]
        )
        == closed_windows
    )
    report = out.latest_report("stream_api_live_traffic")
    assert (report["rows_read"], report["dropped_as_late"]) == (3, 2)


@pytest.mark.parametrize("chosen", [None, 3])
def test_live_traffic_state_partition_count_is_independent_of_shuffle_partitions(
    spark, tmp_path, out, chosen
):
    default_partitions = max(2 * spark.sparkContext.defaultParallelism, 16)
    session = spark.newSession()
    input_dir = tmp_path / "inbox"
    session.conf.set("spark.sql.shuffle.partitions", 3 * default_partitions)
    input_dir.mkdir()
    calls = [make_api_call("2026-03-01 10:50"), make_api_call("2026-03-01 12:30")] * 2
    pq.write_table(arrow_table(schemas.API_CALLS, calls), input_dir / "0.parquet")

    options = StreamOptions(state_partitions=chosen) if chosen else StreamOptions()
    traffic_df = jobs.stream_api_live_traffic(
        session, str(input_dir), out.path, pace=options
    )
    assert_rows(
        traffic_df.select("window_start", "calls"),
        (utc_timestamp("2026-03-01 10:00"), 1),
    )
    partition_dirs = tmp_path.glob("out/_checkpoints/api_live_traffic/state/0/[0-9]*")
    assert len(list(partition_dirs)) == (chosen or default_partitions)
    assert session.conf.get("spark.sql.shuffle.partitions") == str(
        3 * default_partitions
    )


def test_archive_keeps_lowest_row_id_across_many_input_files(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for row_id in range(1, 1003):
        path = input_dir / f"{row_id}.parquet"
        rows = [event("2026-03-01T10:00:00", id="a", row_id=row_id)]
        pq.write_table(
            arrow_table(schemas.ACTIVITY_EVENTS, rows).select(["row_id", "id"]), path
        )
        os.utime(path, (10**9 - row_id,) * 2)
    assert collect_sorted_rows(
        jobs.stream_activity_archive(spark, str(input_dir), out.path).select("row_id")
    ) == [(1,)]


def test_small_consent_upsert_writes_only_incoming_rows(spark, frame, out):
    def upsert_consents(customer_ids, consent, day):
        rows = [
            (f"{day}-{n}", str(n), "insurance", consent, utc_timestamp(day))
            for n in customer_ids
        ]
        ConsentBridge(out).add(frame(schemas.CUSTOMER_CONSENTS, rows))
        return spark.read.parquet(f"{out.path}/consent_bridge/_data").count()

    assert upsert_consents(range(400), True, "2026-01-01") == 400
    assert upsert_consents(range(6), False, "2026-02-01") == 406
    assert ConsentBridge(out).read().where("shared").count() == 394

    upsert_consents(range(3, 403), False, "2025-01-01")
    bridge = ConsentBridge(out)
    assert (bridge.result.count(), bridge.read().where("shared").count()) == (403, 394)


def test_late_probe_recomputes_only_its_url_from_the_affected_outage(frame, out):
    def add_probes(*probes):
        landed_files = [
            make_probe(url, f"2026-03-0{day} 10:{minute:02}", status)
            for url, day, minute, status in probes
        ]
        OutageTracker(out).add(frame(schemas.LANDED_FILES, landed_files))
        return OutageTracker(out)

    outage_probes = [(0, 503), (10, 503), (20, 200)]
    add_probes(
        *[
            (url, day, *probe)
            for url in "uv"
            for day in (1, 2, 3)
            for probe in outage_probes
        ],
        ("v", 4, 0, 503),
    )
    before = add_probes(("v", 4, 30, 503))
    # Delete all other probes so that any outage recomputed unnecessarily would go missing.
    probes_table = out.stored_table("portal_probes", Layout(["probe_date"]))
    probes_table.replace(
        probes_table.read().where(
            "url = 'u' AND day(probed_at) > 1 OR minute(probed_at) = 30"
        )
    )

    after = add_probes(("u", 2, 5, 200))
    assert set(collect_sorted_rows(after.read(0))) ^ set(
        collect_sorted_rows(before.read(0))
    ) == {
        (
            "u",
            utc_timestamp("2026-03-02 10:00"),
            utc_timestamp("2026-03-02 10:20"),
            2,
            1200.0,
        ),
        (
            "u",
            utc_timestamp("2026-03-02 10:00"),
            utc_timestamp("2026-03-02 10:05"),
            1,
            300.0,
        ),
        (
            "u",
            utc_timestamp("2026-03-02 10:10"),
            utc_timestamp("2026-03-02 10:20"),
            1,
            600.0,
        ),
    }
    assert "closed_2026-03-01" not in after.result.partitions(before.result.version)
