import pytest

from tenantlens.plans.refreshes.jobs import refresh_policy_violations
from tenantlens.plans.refreshes.policy import RefreshPolicy
from tenantlens.plans.reportserver import jobs
from tests.builders import utc_timestamp, make_catalog_item, refresh
from tests.comparison import read_exported_rows, collect_sorted_rows


@pytest.fixture
def mapping(tmp_path):
    def write_mapping_csv(*lines):
        (tmp_path / "mapping.csv").write_text("\n".join(["From,To", *lines]))
        return str(tmp_path / "mapping.csv")

    return write_mapping_csv


def test_audit_summary_matches_exported_row_counts(spark, awkward_dir, out):
    summary = jobs.report_server_audit(spark, awkward_dir, out.path).first().asDict()
    assert read_exported_rows(out, "summary.json") == [summary]
    for name in ("folder", "report", "data_source", "subscription", "permission"):
        assert (
            len(read_exported_rows(out, f"{name}s.csv")) == summary[f"{name}_count"] > 0
        )


def test_permissions_migration_drops_roles_missing_from_target(spark, tables, out):
    policies = [
        {"group_user_name": "sales", "roles": ["browser", "Custom"]},
        {"group_user_name": "ops", "roles": ["Custom"]},
    ]
    inheriting_item = make_catalog_item("/heir", policies=policies, inherit_parent=True)
    data_dir = tables(
        report_catalog=[make_catalog_item("/own", policies=policies), inheriting_item]
    )
    jobs.report_permissions_migration(spark, data_dir, out.path, dry_run=True)
    assert not out.stored_table("target_policies").exists
    assert len(read_exported_rows(out, "permissions.json")) == 2
    warnings = read_exported_rows(out, "missing_role_warnings.csv")
    assert sorted(row["group_user_name"] for row in warnings) == ["ops", "sales"]

    jobs.report_permissions_migration(spark, data_dir, out.path)
    assert collect_sorted_rows(out.stored_table("target_policies").read()) == [
        ("/own", "Report", [{"group_user_name": "sales", "roles": ["Browser"]}])
    ]


def test_datasource_migration_upserts_by_path(spark, tables, out, mapping):
    def migrate(*paths, **options):
        # The connection string and account are dummy values.
        definition = dict(
            connect_string="old-1", credential_retrieval="Store", user_name="svc"
        )
        catalog = [
            make_catalog_item(path, "DataSource", data_source=definition)
            for path in paths
        ]
        changes_df = jobs.report_datasource_migration(
            spark, tables(report_catalog=catalog), out.path, **options
        )
        return collect_sorted_rows(changes_df.select("path", "action"))

    def read_target_rows():
        target_df = out.stored_table("target_data_sources").read()
        return collect_sorted_rows(target_df.select("path", "connect_string"))

    assert migrate("/a", "/b") == [("/a", "create"), ("/b", "create")]
    mapping_csv = mapping("old,new", "new-1,main")
    planned = migrate("/b", "/c", mapping_csv=mapping_csv, dry_run=True)
    assert read_target_rows() == [("/a", "old-1"), ("/b", "old-1")]
    assert (
        migrate("/b", "/c", mapping_csv=mapping_csv)
        == planned
        == [("/b", "update"), ("/c", "create")]
    )
    assert read_target_rows() == [("/a", "old-1"), ("/b", "main"), ("/c", "main")]
    assert {"path": "/c", "user_name": "svc"} in read_exported_rows(
        out, "passwords_needed.csv"
    )


def test_subscription_migration_rewrites_only_recipients(spark, tables, out, mapping):
    settings = [
        {"name": "Subject", "value": "a@old.x"},
        None,
        {"name": "cc", "value": "A@OLD.X"},
    ]
    last_run_time = utc_timestamp("2026-03-01 01:02:03.000004")
    subscriptions = [
        None,
        {
            "subscription_id": "s",
            "parameter_values": settings,
            "last_run_time": last_run_time,
        },
        {"subscription_id": "d", "is_data_driven": True},
    ]
    data_dir = tables(
        report_catalog=[make_catalog_item("/r", subscriptions=subscriptions)]
    )
    mapping_csv = mapping("@old.x,@new.x")
    changes_df = jobs.report_subscription_migration(
        spark, data_dir, out.path, mapping_csv
    )
    assert collect_sorted_rows(changes_df.drop("path")) == [
        (2, 1, "s", "Subject", "a@old.x", False),
        (2, 2, "s", None, None, False),
        (2, 3, "s", "cc", "A@new.x", True),
        (3, 0, "d", None, None, False),
    ]
    target_df = (
        out.stored_table("target_subscriptions").read().where("subscription_no = 2")
    )
    assert collect_sorted_rows(
        target_df.select("subscription.*").select("last_run_time", "parameter_values")
    ) == [(last_run_time, [*settings[:2], {"name": "cc", "value": "A@new.x"}])]
    (data_driven_subscription,) = read_exported_rows(
        out, "data_driven_subscriptions.csv"
    )
    assert data_driven_subscription["subscription_id"] == "d"


def test_render_check_reports_status_counts(spark, tables, out):
    render_fields = {
        "item_action": "Render",
        "item_path": "/Sales/R&D é",
        "report_parameters": "y=a b",
    }
    executions = [
        refresh("2026-03-01", byte_count=size, **render_fields) for size in (9, 0, None)
    ]
    jobs.report_render_check(
        spark, tables(report_executions=executions), out.path, "https://new"
    )
    assert out.latest_report("report_render_check") == {"OK": 1, "KO": 2}
    assert {row["url"] for row in read_exported_rows(out, "render_check.csv")} == {
        "https://new?/Sales/R&D%20%C3%A9&rs:Format=PDF&rs:Command=Render&y=a%20b"
    }


def test_custom_refresh_policy_flags_reports_with_owners(spark, tables, out):
    data_dir = tables(
        report_catalog=[
            make_catalog_item(
                "/report", refresh_class="operational", created_by="ann@x"
            )
        ],
        report_executions=[refresh("2026-03-01 23:50"), refresh("2026-03-02 00:05")],
    )
    assert refresh_policy_violations(spark, data_dir).isEmpty()
    strict_policy = RefreshPolicy(min_gap_minutes={"operational": 16})
    (violation,) = refresh_policy_violations(
        spark, data_dir, out.path, strict_policy
    ).collect()
    assert (violation.refresh_date.day, violation.too_soon) == (2, 1)
    (flagged,) = read_exported_rows(out, "flagged_reports.csv")
    assert (flagged["item_path"], flagged["owner"]) == ("/report", "ann@x")


def test_subscription_migration_supports_large_mappings(spark, tables, mapping):
    lines = [f"old{n}@x,new{n}@x" for n in range(2000)] + [
        "NEW1999@x,last$1\\@x",
        "É@x,e@x",
    ]
    settings = [{"name": "TO", "value": "OLD7@X;old1999@x;é@x;other@x"}]
    data_dir = tables(
        report_catalog=[
            make_catalog_item("/r", subscriptions=[{"parameter_values": settings}])
        ]
    )
    changes_df = jobs.report_subscription_migration(
        spark, data_dir, mapping_csv=mapping(*lines)
    )
    assert changes_df.schema["value"].dataType.simpleString() == "string"
    assert collect_sorted_rows(changes_df.select("value")) == [
        ("new7@x;last$1\\@x;e@x;other@x",)
    ]
