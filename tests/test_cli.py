import re
from datetime import datetime
from pathlib import Path

import pytest

from tenantlens.cli import JOBS, build_parser, main
from tenantlens.plans.refreshes.policy import RefreshPolicy
from tests.builders import make_api_call


def parse_args(*argv):
    return vars(build_parser().parse_args(argv))


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--save-as" in capsys.readouterr().out


def test_documented_jobs_match_registered_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE)) == sorted(JOBS)


def test_options_are_parsed_to_job_parameter_types():
    timestamps = ["2026-01-01", "2026-02-01T06:00"]
    collection_args = parse_args(
        "tenant_collection_run", "--data-dir=d", "--as-of", *timestamps
    )
    assert collection_args["as_of"] == [datetime(2026, 1, 1), datetime(2026, 2, 1, 6)]
    assert "retention_days" not in collection_args
    policy_args = parse_args(
        "refresh_policy_violations", "--data-dir=d", '--policy={"max_minutes": 5}'
    )
    assert policy_args["policy"] == RefreshPolicy(max_minutes=5)
    assert (
        parse_args("report_datasource_migration", "--data-dir=d", "--dry-run")[
            "dry_run"
        ]
        is True
    )


@pytest.mark.parametrize("options", [[], ["--data-dir=d", '--policy={"colour": 1}']])
def test_invalid_options_are_rejected_before_spark_starts(options):
    with pytest.raises(SystemExit, match="2"):
        parse_args("refresh_policy_violations", *options)


@pytest.mark.parametrize(
    "job", ["slowest_reports", "connection_audit_export", "report_access_review"]
)
def test_reference_time_option_is_required(job, capsys):
    with pytest.raises(SystemExit, match="2"):
        parse_args(job, "--data-dir=d")
    assert "required" in capsys.readouterr().err


def test_job_runs_from_command_line(spark, tables, out, tmp_path, capsys):
    data_dir = tables(
        api_calls=[
            make_api_call("2026-05-03", request_id="recent"),
            make_api_call("2026-05-01"),
        ]
    )
    export_args = ["api_call_log_export", "--data-dir", data_dir, "--out-dir", out.path]
    main([*export_args, "--as-of", "2026-05-04", "--days-back", "2"])
    assert "recent" in capsys.readouterr().out
    previous_export_path = out.location("api_call_log.csv")

    main([*export_args, "--as-of", "2026-05-04", "--save-as", str(tmp_path / "saved")])
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 2
    main(["unused", "--out-dir", out.path])
    assert previous_export_path in capsys.readouterr().out.splitlines()
